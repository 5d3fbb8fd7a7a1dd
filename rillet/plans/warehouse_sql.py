"""Reference SQL (DuckDB dialect) for the sales warehouse; reads views ``sales_landing`` and ``landed_files``."""

from rillet.plans.sales_sql import VERDICTS_CTE
from rillet.plans.text_sql import EXPANSIONS


def _cleaned(column: str) -> str:
    text = (f"regexp_replace(regexp_replace(coalesce({column}, ''), '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g'), "
            "'[\\x09-\\x0d ]+', ' ', 'g')")
    for source, upper in EXPANSIONS:
        text = f"replace({text}, '{source}', '{upper}')"
    return f"upper({text})"


SALES_WAREHOUSE_SQL = VERDICTS_CTE + f"""
SELECT CAST(f.landed_at AS DATE) AS load_date, {_cleaned("c.ville")} AS ville, {_cleaned("c.produit")} AS produit,
       CAST(count(*) AS BIGINT) AS line_count, CAST(sum(quantite) AS BIGINT) AS units,
       CAST(sum(CAST(montant AS DECIMAL(38,10))) AS DOUBLE) AS revenue
FROM clean c JOIN landed_files f USING (file_name) GROUP BY 1, 2, 3
"""
