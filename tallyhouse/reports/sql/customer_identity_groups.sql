WITH RECURSIVE holders AS (
    SELECT DISTINCT cst_id, cst_key FROM crm_cust_info WHERE cst_id IS NOT NULL
), labels (cst_id, group_id) USING KEY (cst_id) AS (
    SELECT DISTINCT cst_id, cst_id FROM holders
    UNION ALL
    SELECT holders.cst_id, min(offered)
    FROM (
        SELECT cst_key, min(group_id) AS offered
        FROM labels JOIN holders USING (cst_id)
        WHERE trim(cst_key, ' ') != ''
        GROUP BY cst_key
    )
    JOIN holders USING (cst_key)
    JOIN recurring.labels held ON held.cst_id = holders.cst_id AND offered < held.group_id
    GROUP BY holders.cst_id
)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size FROM labels
