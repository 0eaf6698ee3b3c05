"""Warehouse write jobs: the bronze, silver and gold loads, and the pipeline that orchestrates them."""
