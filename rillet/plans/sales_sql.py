"""Reference SQL (DuckDB dialect) for the sales queries.

Statements read views ``sales_landing`` and ``landed_files``.  Amounts are
summed as DECIMAL and cast to DOUBLE last.
"""

_DECIMAL = "\\s*[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?\\s*"
_INTEGER = "\\s*[+-]?[0-9]+\\s*"

VERDICTS_CTE = f"""
WITH typed AS (
  SELECT l.*,
    CASE WHEN regexp_full_match(prix, '{_DECIMAL}') THEN TRY_CAST(trim(prix) AS DOUBLE) END AS prix_d,
    CASE WHEN regexp_full_match(quantite, '{_INTEGER}') THEN TRY_CAST(trim(quantite) AS BIGINT) END
      AS quantite_l
  FROM sales_landing l
), bad AS (
  SELECT file_name, count(*) FILTER (WHERE prix_d IS NULL OR quantite_l IS NULL) AS bad_line_count
  FROM typed GROUP BY file_name
), verdicts AS (
  SELECT f.file_name,
    CASE WHEN f.size_bytes = 0 THEN 'empty_file'
         WHEN f.header IS NULL OR f.header <> 'id_vente,ville,produit,prix,quantite' THEN 'bad_header'
         WHEN coalesce(b.bad_line_count, 0) > 0 THEN 'bad_value'
    END AS reason,
    CAST(coalesce(b.bad_line_count, 0) AS BIGINT) AS bad_line_count
  FROM landed_files f LEFT JOIN bad b USING (file_name)
), clean AS (
  SELECT t.file_name, t.line_no, t.id_vente, t.ville, t.produit, t.prix_d AS prix,
         t.quantite_l AS quantite, t.prix_d * t.quantite_l AS montant
  FROM typed t JOIN verdicts v USING (file_name) WHERE v.reason IS NULL
)
"""

HEADER_CHECK_SQL = """
SELECT file_name, coalesce(header = 'id_vente,ville,produit,prix,quantite', false) AS header_ok
FROM landed_files
"""

LANDING_MANIFEST_SQL = "SELECT file_name, size_bytes, size_bytes > 0 AS usable FROM landed_files"

REJECTED_SALES_FILES_SQL = VERDICTS_CTE + (
    "SELECT file_name, reason, bad_line_count FROM verdicts WHERE reason IS NOT NULL"
)

SALES_WITH_AMOUNT_SQL = VERDICTS_CTE + "SELECT * FROM clean"

SALES_CLEAN_ZONE_SQL = VERDICTS_CTE + (
    "SELECT id_vente, ville, produit, prix, quantite, montant FROM clean"
)

_MONEY = "CAST(sum(CAST(montant AS DECIMAL(38,10))) AS DOUBLE)"

REVENUE_BY_CITY_SQL = VERDICTS_CTE + f"SELECT ville, {_MONEY} AS revenue FROM clean GROUP BY ville"

REVENUE_BY_PRODUCT_SQL = VERDICTS_CTE + (
    f"SELECT produit, {_MONEY} AS revenue FROM clean GROUP BY produit"
)

REVENUE_BY_CITY_PRODUCT_SQL = VERDICTS_CTE + f"""
SELECT ville, produit, CAST(count(*) AS BIGINT) AS line_count, CAST(sum(quantite) AS BIGINT) AS units,
       {_MONEY} AS revenue
FROM clean GROUP BY ville, produit
"""

SALES_ETL_SQL = REVENUE_BY_CITY_SQL

REVENUE_JSON_ROUNDTRIP_SQL = VERDICTS_CTE + (
    f"SELECT ville, {_MONEY} AS revenue FROM clean WHERE ville IS NOT NULL GROUP BY ville"
)

SALES_BREAKDOWN_SQL = VERDICTS_CTE + f"""
SELECT 'ville' AS section, ville AS label, {_MONEY} AS revenue FROM clean GROUP BY ville
UNION ALL
SELECT 'produit', produit, {_MONEY} FROM clean GROUP BY produit
"""

LANDING_DELAY_SQL = """
SELECT file_name,
       TRY_CAST(regexp_extract(file_name, '_([0-9]{4}-[0-9]{2}-[0-9]{2})_', 1) AS DATE) AS file_date,
       CAST(landed_at AS DATE) AS landed_date,
       CAST(CAST(landed_at AS DATE) - TRY_CAST(regexp_extract(file_name, '_([0-9]{4}-[0-9]{2}-[0-9]{2})_', 1)
            AS DATE) AS INTEGER) AS delay_days
FROM landed_files
"""

DAILY_SALES_REVENUE_SQL = VERDICTS_CTE + f"""
SELECT TRY_CAST(regexp_extract(file_name, '_([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})_', 1) AS DATE) AS sales_date,
       CAST(count(*) AS BIGINT) AS line_count, {_MONEY} AS revenue
FROM clean GROUP BY 1
"""

SALES_DAILY_RUNS_SQL = VERDICTS_CTE + f"""
SELECT CAST(f.landed_at AS DATE) AS run_date, coalesce(c.ville, '') AS ville, {_MONEY} AS revenue
FROM clean c JOIN landed_files f USING (file_name) GROUP BY 1, 2
"""
