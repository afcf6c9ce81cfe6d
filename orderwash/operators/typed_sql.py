"""Reference SQL (DuckDB dialect) for the row-level queries, used to test the Spark jobs.

Each constant is a complete query over the landing tables registered as views under their
own names. The SQL states what each query returns in the most direct way - window functions
and sorts instead of the partial aggregations the Spark jobs use - so the two are independent
descriptions of one result.
"""

from __future__ import annotations

from orderwash.contract import CANONICAL_COLUMNS, NON_KEY_COLUMNS, SIMPLE_LAYOUT_DEFAULTS

_C = CANONICAL_COLUMNS
_COLS = ", ".join(_C)


def _list(values: list[str]) -> str:
    return "[" + ", ".join(f"'{v}'" for v in values) + "]"


def _double(x: str) -> str:
    """Lenient double parse of a text expression."""
    return f"""(CASE
        WHEN regexp_full_match({x}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN TRY_CAST({x} AS DOUBLE)
        WHEN lower(regexp_replace({x}, '^[+-]', '')) = 'nan' THEN 'NaN'::DOUBLE
        WHEN lower(regexp_replace({x}, '^[+-]', '')) IN ('inf', 'infinity')
            THEN CASE WHEN {x} LIKE '-%' THEN '-Infinity'::DOUBLE ELSE 'Infinity'::DOUBLE END
        END)"""


def _quantity(x: str) -> str:
    mag = f"""(CASE WHEN regexp_extract({x}, '^[+-]?([0-9]*)', 1) = '' THEN 0::HUGEINT
        ELSE TRY_CAST(regexp_extract({x}, '^[+-]?([0-9]*)', 1) AS HUGEINT) END)"""
    val = f"(CASE WHEN {x} LIKE '-%' THEN -{mag} ELSE {mag} END)"
    return f"""(CASE WHEN regexp_full_match({x}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)')
        AND {val} BETWEEN -2147483648 AND 2147483647 THEN {val}::INTEGER END)"""


def _date(x: str) -> str:
    return f"(CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST({x} AS DATE) END)"


def _money(x: str) -> str:
    return _double(f"replace(replace(trim({x}, ' '), '$', ''), ',', '')")


_CSV_SPLIT = """list_transform(
    regexp_extract_all(',' || regexp_replace({x}, '\\r$', ''), ',("(?:[^"]|"")*"|[^,]*)', 1),
    lambda f: nullif(CASE WHEN f LIKE '"%' AND length(f) >= 2
                     THEN replace(substr(f, 2, length(f) - 2), '""', '"') ELSE f END, ''))"""

_SIMPLE = {c: f"'{v}'" for c, v in SIMPLE_LAYOUT_DEFAULTS.items()}
_SIMPLE.update(
    order_id="trim(id, ' ')",
    customer_id="'CUST-' || trim(id, ' ')",
    product_id="'PROD-' || trim(id, ' ')",
    customer_name="trim(name, ' ')",
    product_name="'Item-' || trim(name, ' ')",
    sales="trim(amount, ' ')",
)

RAW_TEXT_CTE = f"""
raw_header AS (
    SELECT file_id, list_transform({_CSV_SPLIT.format(x="min(text)")}, lambda n: lower(trim(n, ' '))) AS names
    FROM raw_lines WHERE line_no = 1 GROUP BY file_id
),
raw_fields AS (
    SELECT file_id, line_no, {_CSV_SPLIT.format(x="text")} AS fields
    FROM raw_lines WHERE line_no > 1 AND regexp_replace(text, '\\r$', '') <> ''
),
raw_text AS (
    SELECT l.file_id, l.line_no,
        {", ".join(f"CASE WHEN coalesce(list_position(h.names, '{c}'), 0) > 0 THEN l.fields[list_position(h.names, '{c}')] END AS {c}" for c in _C)}
    FROM raw_fields l JOIN raw_header h USING (file_id)
)"""

TEXT_CTE = f"""
{RAW_TEXT_CTE},
text_rows AS (
    SELECT file_id, line_no, {_COLS} FROM order_rows
    UNION ALL SELECT file_id, line_no, {_COLS} FROM raw_text
    UNION ALL SELECT file_id, line_no, {", ".join(f"{_SIMPLE[c]}::VARCHAR AS {c}" for c in _C)} FROM short_rows
    UNION ALL SELECT file_id, line_no, {", ".join(f"NULL::VARCHAR AS {c}" for c in _C)} FROM loose_rows
),
named_text AS (
    SELECT t.*, coalesce(f.name, 'unknown.csv') AS source_file
    FROM text_rows t LEFT JOIN landing_files f USING (file_id)
)"""


def typed_select(src: str, *more: str) -> str:
    parts = [*more]
    for c in _C:
        t = f"trim({c}, ' ')"
        if c in ("order_date", "ship_date"):
            parts.append(f"{_date(t)} AS {c}")
        elif c in ("sales", "profit"):
            parts.append(f"{_money(c)} AS {c}")
        elif c == "quantity":
            parts.append(f"{_quantity(t)} AS {c}")
        elif c == "discount":
            parts.append(f"{_double(t)} AS {c}")
        else:
            parts.append(f"{t} AS {c}")
    return f"SELECT file_id, line_no::INTEGER AS line_no, source_file, {', '.join(parts)} FROM {src}"


_RULES = [
    ("order_id", "order_id IS NOT NULL AND order_id <> ''"),
    ("order_date", "order_date IS NOT NULL"),
    ("ship_date", "ship_date IS NOT NULL"),
    ("customer_id", "customer_id IS NOT NULL AND customer_id <> ''"),
    ("product_id", "product_id IS NOT NULL AND product_id <> ''"),
    ("sales", "sales IS NOT NULL AND sales >= 0"),
    ("quantity", "quantity IS NOT NULL AND quantity > 0"),
    ("discount", "discount IS NOT NULL AND discount >= 0 AND discount <= 1 AND NOT isnan(discount)"),
]
VALID = " AND ".join(f"coalesce({r}, false)" for _, r in _RULES)
_ROW = f"file_id, line_no, source_file, {_COLS}"
_KEY = "order_id, product_id, order_date, customer_id"
_SURVIVOR_ORDER = ", ".join(f"{c} ASC NULLS LAST" for c in NON_KEY_COLUMNS) + ", line_no ASC"

STAGES_CTES = f"""{TEXT_CTE},
typed AS ({typed_select("named_text")}),
annotated AS (SELECT *, ({VALID}) AS is_valid FROM typed),
valid AS (SELECT {_ROW} FROM annotated WHERE is_valid),
invalid AS (SELECT {_ROW} FROM annotated WHERE NOT is_valid),
ranked AS (
    SELECT *, count(*) OVER (PARTITION BY file_id, {_KEY}) AS group_rows,
        row_number() OVER (PARTITION BY file_id, {_KEY} ORDER BY {_SURVIVOR_ORDER}) AS rn
    FROM valid
),
clean AS (SELECT {_ROW} FROM ranked WHERE rn = 1),
duplicates AS (SELECT {_ROW} FROM ranked WHERE group_rows > 1),
groups AS (SELECT file_id, source_file, {_KEY}, count(*) AS group_rows FROM valid GROUP BY ALL),
file_counts AS (
    SELECT a.file_id, a.source_file, count(*) AS raw, count(*) FILTER (WHERE is_valid) AS valid,
        count(*) FILTER (WHERE NOT is_valid) AS invalid,
        coalesce(any_value(g.duplicate), 0) AS duplicate, coalesce(any_value(g.clean), 0) AS clean
    FROM annotated a LEFT JOIN (
        SELECT file_id, sum(CASE WHEN group_rows > 1 THEN group_rows ELSE 0 END) AS duplicate,
            count(*) AS clean FROM groups GROUP BY file_id
    ) g USING (file_id)
    GROUP BY a.file_id, a.source_file
)"""
STAGES_CTE = f"WITH {STAGES_CTES}"

TYPED_ORDERS_SQL = f"{STAGES_CTE} SELECT {_ROW} FROM typed"
VALID_ROWS_SQL = f"{STAGES_CTE} SELECT * FROM valid"
INVALID_ROWS_SQL = f"{STAGES_CTE} SELECT * FROM invalid"
DEDUP_BY_KEY_SQL = f"{STAGES_CTE} SELECT * FROM clean"
DUPLICATE_ROWS_SQL = f"{STAGES_CTE} SELECT * FROM duplicates"
DUPLICATE_KEYS_SQL = f"{STAGES_CTE} SELECT * FROM groups WHERE group_rows > 1"
DISTINCT_SOURCES_SQL = f"{STAGES_CTE} SELECT DISTINCT file_id, source_file FROM typed"
DUPLICATES_FOR_SOURCE_SQL = (
    f"{STAGES_CTE} SELECT * FROM duplicates WHERE source_file = 'orders_20260103_0000000.csv'"
)
INVALID_REASONS_SQL = f"""{STAGES_CTE}
SELECT file_id, line_no, source_file,
    list_filter([{", ".join(f"CASE WHEN NOT coalesce({r}, false) THEN '{n}' END" for n, r in _RULES)}], lambda x: x IS NOT NULL) AS reasons
FROM invalid"""
RULE_FAILURE_COUNTS_SQL = f"""{STAGES_CTE}
SELECT file_id, source_file, rule, count(*) AS rows FROM (
    {" UNION ALL ".join(f"SELECT file_id, source_file, '{n}' AS rule FROM typed WHERE NOT coalesce({r}, false)" for n, r in _RULES)}
) GROUP BY ALL"""
CONFLICTING_DUPLICATES_SQL = f"""{STAGES_CTE}
SELECT file_id, source_file, {_KEY}, count(*) AS group_rows,
    count(DISTINCT ({", ".join(NON_KEY_COLUMNS)})) AS versions
FROM valid GROUP BY file_id, source_file, {_KEY}
HAVING count(*) > 1 AND count(DISTINCT ({", ".join(NON_KEY_COLUMNS)})) >= 2"""
CROSS_FILE_REPEATS_SQL = f"""{STAGES_CTE}
SELECT {_KEY}, count(*) AS file_count, list_sort(list(file_id)) AS file_ids
FROM clean GROUP BY {_KEY} HAVING count(*) >= 2"""
_WS = "[ \\t\\n\\r\\f\\v\\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]"
KEY_CASE_COLLISIONS_SQL = f"""{STAGES_CTE},
norm AS (
    SELECT file_id, source_file, order_date, order_id, product_id, customer_id,
        {", ".join(f"lower(regexp_replace({c}, '^{_WS}+|{_WS}+$', '', 'g')) AS norm_{c}" for c in ("order_id", "product_id", "customer_id"))}
    FROM valid
)
SELECT file_id, source_file, norm_order_id, norm_product_id, norm_customer_id, order_date,
    count(DISTINCT (order_id, product_id, customer_id)) AS variants, count(*) AS rows
FROM norm GROUP BY ALL HAVING count(DISTINCT (order_id, product_id, customer_id)) >= 2"""
TOP_DUPLICATE_GROUPS_SQL = f"""{STAGES_CTE}
SELECT (row_number() OVER (ORDER BY group_rows DESC, file_id, order_id, product_id, order_date, customer_id))::INTEGER AS rank,
    file_id, source_file, {_KEY}, group_rows
FROM groups WHERE group_rows > 1
ORDER BY rank LIMIT 20"""
COUNTS_BY_SOURCE_SQL = f"""{STAGES_CTE}
SELECT stage, file_id, source_file, rows FROM (
    {" UNION ALL ".join(f"SELECT '{s}' AS stage, file_id, source_file, {s} AS rows FROM file_counts" for s in ("raw", "valid", "invalid", "duplicate", "clean"))}
) WHERE rows > 0"""
QUALITY_BY_ARRIVAL_DAY_SQL = f"""{STAGES_CTE}
SELECT CAST(l.arrived_at AS DATE) AS arrival_date, count(*) AS files, sum(raw) AS raw_rows,
    sum(valid) AS valid_rows, sum(invalid) AS invalid_rows, sum(duplicate) AS duplicate_rows,
    sum(clean) AS clean_rows
FROM file_counts c JOIN landing_files l USING (file_id) GROUP BY 1"""
NULL_PROFILE_SQL = f"""WITH {TEXT_CTE},
unpivoted AS (
    {" UNION ALL ".join(f"SELECT file_id, source_file, '{c}' AS column_name, {c} AS value FROM named_text" for c in _C)}
)
SELECT file_id, source_file, column_name, count(*) AS rows,
    count(*) FILTER (WHERE value IS NULL) AS null_values,
    count(*) FILTER (WHERE value IS NOT NULL AND trim(value, ' ') = '') AS blank_values
FROM unpivoted GROUP BY ALL"""
HEADER_LAYOUTS_SQL = f"""
WITH h AS (
    SELECT file_id, name, header,
        list_transform(string_split(header, ','), lambda n: lower(trim(n, ' '))) AS names
    FROM landing_files
)
SELECT file_id, name AS source_file,
    CASE WHEN header IS NULL THEN 'none'
         WHEN list_contains(names, 'order_id') THEN 'orders'
         WHEN list_contains(names, 'id') AND list_contains(names, 'name') AND list_contains(names, 'amount') THEN 'simple'
         ELSE 'other' END AS layout,
    CASE WHEN list_contains(names, 'order_id') THEN list_filter({_list(_C)}, lambda c: NOT list_contains(names, c)) END AS missing_columns,
    CASE WHEN list_contains(names, 'order_id') THEN list_filter(names, lambda n: NOT list_contains({_list(_C)}, n)) END AS extra_columns
FROM h"""
ADAPT_SIMPLE_LAYOUT_SQL = f"""
SELECT file_id, line_no::INTEGER AS line_no, source_file,
    {", ".join(f"{_SIMPLE[c]}::VARCHAR AS {c}" for c in _C)}
FROM (SELECT s.file_id, s.line_no, s.id, s.name, s.amount, l.name AS source_file, l.header
      FROM short_rows s JOIN landing_files l USING (file_id)) l
WHERE list_contains(list_transform(string_split(l.header, ','), lambda n: lower(trim(n, ' '))), 'id')
  AND list_contains(list_transform(string_split(l.header, ','), lambda n: lower(trim(n, ' '))), 'name')
  AND list_contains(list_transform(string_split(l.header, ','), lambda n: lower(trim(n, ' '))), 'amount')
  AND NOT list_contains(list_transform(string_split(l.header, ','), lambda n: lower(trim(n, ' '))), 'order_id')"""
CONFORM_SCHEMA_SQL = f"""
SELECT file_id, line_no::INTEGER AS line_no, coalesce(l.name, 'unknown.csv') AS source_file, {", ".join(f"t.{c}" for c in _C)}
FROM (SELECT file_id, line_no, {_COLS} FROM order_rows
      UNION ALL SELECT file_id, line_no, {", ".join(f"NULL::VARCHAR AS {c}" for c in _C)} FROM loose_rows) t
LEFT JOIN landing_files l USING (file_id)"""
TRIM_COLUMNS_SQL = f"""
SELECT file_id, line_no::INTEGER AS line_no, coalesce(l.name, 'unknown.csv') AS source_file,
    {", ".join(f"trim(o.{c}, ' ') AS {c}" for c in _C)}
FROM order_rows o LEFT JOIN landing_files l USING (file_id)"""
PARSE_DATES_SQL = f"""
SELECT file_id, line_no::INTEGER AS line_no, {_date("trim(order_date, ' ')")} AS order_date,
    {_date("trim(ship_date, ' ')")} AS ship_date FROM order_rows"""
PARSE_MONEY_SQL = f"""
SELECT file_id, line_no::INTEGER AS line_no, {_money("sales")} AS sales, {_money("profit")} AS profit
FROM order_rows"""
CAST_NUMERICS_SQL = f"""
SELECT file_id, line_no::INTEGER AS line_no, {_quantity("trim(quantity, ' ')")} AS quantity,
    {_double("trim(discount, ' ')")} AS discount FROM order_rows"""
PARSE_RAW_LINES_SQL = f"WITH {RAW_TEXT_CTE} SELECT file_id, line_no::INTEGER AS line_no, {_COLS} FROM raw_text"
UNION_BY_NAME_SQL = f"""
SELECT row_id, file_id, line_no, {_COLS}, NULL::VARCHAR AS id, NULL::VARCHAR AS name,
    NULL::VARCHAR AS amount, NULL::VARCHAR[] AS fields FROM order_rows
UNION ALL SELECT row_id, file_id, line_no, {", ".join(f"NULL::VARCHAR AS {c}" for c in _C)}, id, name, amount, NULL FROM short_rows
UNION ALL SELECT row_id, file_id, line_no, {", ".join(f"NULL::VARCHAR AS {c}" for c in _C)}, NULL, NULL, NULL, fields FROM loose_rows"""

INVALID_RULES_BY_ARRIVAL_DAY_SQL = f"""
SELECT CAST(l.arrived_at AS DATE) AS arrival_date, r.rule, count(*) AS files, sum(r.rows) AS rows
FROM ({RULE_FAILURE_COUNTS_SQL}) r JOIN landing_files l USING (file_id) GROUP BY 1, 2"""
