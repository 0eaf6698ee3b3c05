WITH fact AS ${star} FROM ${country_category_totals} ORDER BY total_sales DESC NULLS FIRST
