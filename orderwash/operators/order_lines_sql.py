"""Reference SQL (DuckDB dialect) for the queries on order lines across files."""

from __future__ import annotations

from orderwash.contract import CANONICAL_COLUMNS, KEY_COLUMNS, NON_KEY_COLUMNS
from orderwash.operators.typed_sql import INVALID_REASONS_SQL, STAGES_CTES, VALID, typed_select
from orderwash.plans.runs_sql import AS_OF, DAILY_FULL_CLEAN_SQL, LATEST_FILES_CTES, POLL_TIMES

_COLS = ", ".join(CANONICAL_COLUMNS)
_KEY = ", ".join(KEY_COLUMNS)

PUBLISHED_ORDER_LINES_SQL = f"""
SELECT date_trunc('month', order_date)::DATE AS order_month, d.*
FROM ({DAILY_FULL_CLEAN_SQL}) d JOIN landing_files l USING (file_id)
QUALIFY row_number() OVER (PARTITION BY {_KEY} ORDER BY l.arrived_at DESC, file_id DESC) = 1"""

MONTHLY_SALES_REPORT_SQL = f"""
SELECT order_month, region, category, count(DISTINCT order_id) AS orders, count(*) AS order_lines,
    sum(quantity) AS quantity, coalesce(sum(sales) FILTER (WHERE isfinite(sales)), 0) AS sales,
    coalesce(sum(profit) FILTER (WHERE isfinite(profit)), 0) AS profit,
    count(*) FILTER (WHERE NOT isfinite(sales) OR NOT isfinite(profit)) AS non_finite_rows
FROM ({PUBLISHED_ORDER_LINES_SQL}) GROUP BY order_month, region, category"""

OPEN_QUARANTINE_SQL = f"""WITH {STAGES_CTES}, {LATEST_FILES_CTES},
current_files AS (SELECT file_id, l.arrived_at FROM chosen JOIN landing_files l USING (file_id))
SELECT i.file_id, i.line_no, i.source_file, f.arrived_at, r.reasons, {", ".join(f"i.{c}" for c in CANONICAL_COLUMNS)}
FROM invalid i JOIN current_files f USING (file_id) JOIN ({INVALID_REASONS_SQL}) r USING (file_id, line_no)
WHERE NOT EXISTS (
    SELECT 1 FROM valid v JOIN current_files g USING (file_id)
    WHERE {" AND ".join(f"v.{c} = i.{c}" for c in KEY_COLUMNS)}
      AND (v.file_id = i.file_id OR g.arrived_at >= f.arrived_at))"""

_BEFORE = ", ".join(f"lag({c}) OVER w AS p_{c}" for c in NON_KEY_COLUMNS)
_CHANGED = " OR ".join(f"{c} IS DISTINCT FROM p_{c}" for c in NON_KEY_COLUMNS)
ORDER_LINE_HISTORY_SQL = f"""WITH {STAGES_CTES},
dated AS (
    SELECT c.*, l.arrived_at, row_number() OVER w AS n, {_BEFORE}
    FROM clean c JOIN landing_files l USING (file_id)
    WINDOW w AS (PARTITION BY {_KEY} ORDER BY l.arrived_at, file_id)
),
numbered AS (
    SELECT *, n = 1 OR {_CHANGED} AS starts,
        count(*) FILTER (WHERE n = 1 OR {_CHANGED}) OVER (PARTITION BY {_KEY} ORDER BY n) AS version
    FROM dated
),
sized AS (SELECT *, count(*) OVER (PARTITION BY {_KEY}, version) AS files FROM numbered)
SELECT version, arrived_at AS valid_from,
    lead(arrived_at) OVER (PARTITION BY {_KEY} ORDER BY version) AS valid_to,
    files, file_id, line_no, source_file, {_COLS}
FROM sized WHERE starts"""


_CUSTOMER = ["customer_name", "segment", "country", "city", "state", "postal_code", "region"]
_PRODUCT = ["category", "sub_category", "product_name"]


def _newest(key: str, columns: list[str]) -> str:
    return ", ".join(f"first_value({c}) OVER {key} AS {c}" for c in columns)


ORDER_STAR_SCHEMA_SQL = f"""SELECT {_COLS} FROM (
    SELECT p.* EXCLUDE ({", ".join(_CUSTOMER + _PRODUCT)}), {_newest("customer", _CUSTOMER)}, {_newest("product", _PRODUCT)}
    FROM ({PUBLISHED_ORDER_LINES_SQL}) p JOIN landing_files l USING (file_id)
    WINDOW customer AS (PARTITION BY customer_id ORDER BY l.arrived_at DESC, file_id DESC, line_no DESC),
        product AS (PARTITION BY product_id ORDER BY l.arrived_at DESC, file_id DESC, line_no DESC))"""

PRODUCTS_BOUGHT_TOGETHER_SQL = f"""WITH basket AS (SELECT DISTINCT order_id, product_id FROM ({PUBLISHED_ORDER_LINES_SQL})),
sizes AS (SELECT product_id, count(*) AS n FROM basket GROUP BY product_id),
pairs AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders
    FROM basket a JOIN basket b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY ALL
)
SELECT product_a, product_b, orders, a.n AS orders_a, b.n AS orders_b,
    orders * (SELECT count(DISTINCT order_id) FROM basket)::DOUBLE / (a.n * b.n) AS lift
FROM pairs JOIN sizes a ON a.product_id = product_a JOIN sizes b ON b.product_id = product_b"""


def _iso_date(c: str) -> str:
    """The text of a date, rewritten as yyyy-MM-dd where it is written another way."""
    x = f"trim({c}, ' ')"
    return f"""CASE
        WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}')
            THEN split_part({x}, '-', 1) || '-' || lpad(split_part({x}, '-', 2), 2, '0') || '-' || lpad(split_part({x}, '-', 3), 2, '0')
        WHEN regexp_full_match({x}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') THEN {x}[7:10] || '-' || {x}[1:2] || '-' || {x}[4:5]
        WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') THEN {x}[1:10]
        ELSE {x} END"""


_MENDED = {
    "order_date": _iso_date("order_date"),
    "ship_date": _iso_date("ship_date"),
    "quantity": "replace(quantity, ',', '')",
    "discount": "CASE WHEN trim(discount, ' ') LIKE '%\\%' ESCAPE '\\' THEN "
    "coalesce((TRY_CAST(regexp_extract(trim(discount, ' '), '^([+-]?[0-9.]+(?:[eE][+-]?[0-9]+)?)%$', 1) AS DOUBLE) / 100)::VARCHAR, discount) ELSE discount END",
}
_MENDED_COLS = ", ".join(f"{_MENDED[c]} AS {c}" if c in _MENDED else c for c in CANONICAL_COLUMNS)
REPAIR_QUARANTINE_SQL = f"""WITH {STAGES_CTES},
still_open AS (SELECT DISTINCT file_id, line_no FROM ({OPEN_QUARANTINE_SQL})),
texts AS (SELECT row_number() OVER () AS n, t.* FROM named_text t SEMI JOIN still_open USING (file_id, line_no)),
before AS ({typed_select("texts", "n")}),
mended AS (SELECT n, file_id, line_no, source_file, {_MENDED_COLS} FROM texts),
after AS (SELECT * FROM ({typed_select("mended", "n")}) WHERE {VALID})
SELECT a.file_id, a.line_no, a.source_file,
    list_filter([{", ".join(f"CASE WHEN b.{c} IS NULL THEN '{c}' END" for c in _MENDED)}], lambda x: x IS NOT NULL) AS repaired,
    EXISTS (SELECT 1 FROM ({PUBLISHED_ORDER_LINES_SQL}) p WHERE {" AND ".join(f"p.{c} = a.{c}" for c in KEY_COLUMNS)}) AS already_published,
    {", ".join(f"a.{c}" for c in CANONICAL_COLUMNS)}
FROM after a JOIN before b USING (n)"""

# States the published lines of every poll in full and compares neighbours.
SALES_RESTATEMENTS_SQL = f"""WITH {STAGES_CTES}, {POLL_TIMES},
listed AS (
    SELECT DISTINCT s.poll_id, t.polled_at, s.path FROM file_snapshots s JOIN poll_times t USING (poll_id)
    WHERE regexp_extract(s.path, '([^/]*)$', 1) LIKE '%.csv'
),
chosen AS ({AS_OF.format(chosen="listed")}),
numbered AS (SELECT poll_id, row_number() OVER (ORDER BY poll_id) AS n FROM poll_times),
published AS (
    SELECT n, {_KEY}, sales FROM chosen JOIN numbered USING (poll_id) JOIN clean USING (file_id) JOIN landing_files l USING (file_id)
    QUALIFY row_number() OVER (PARTITION BY n, {_KEY} ORDER BY l.arrived_at DESC, file_id DESC) = 1
),
paired AS (
    SELECT n, date_trunc('month', order_date)::DATE AS order_month, b.sales AS old, a.sales AS new
    FROM published a FULL JOIN (SELECT * REPLACE (n + 1 AS n) FROM published) b USING (n, {_KEY})
)
SELECT poll_id, order_month, count(old) AS lines_before, count(*) FILTER (WHERE old IS NULL) AS lines_added,
    count(*) FILTER (WHERE new IS NULL) AS lines_removed, count(*) FILTER (WHERE old <> new) AS lines_changed,
    count(new) AS lines_after, coalesce(sum(old) FILTER (WHERE isfinite(old)), 0) AS sales_before,
    coalesce(sum(new) FILTER (WHERE isfinite(new)), 0) AS sales_after
FROM paired JOIN numbered USING (n) GROUP BY poll_id, order_month
HAVING count(*) FILTER (WHERE old IS DISTINCT FROM new) > 0"""
