"""Reference SQL for the named queries, written for DuckDB.

Each constant states in plain SQL what one query returns, over views named
``price_files``, ``price_lines`` and ``company_meta``. The test suite runs the
Spark query and the SQL on the same small tables and compares the rows, so the
SQL is an independent second implementation, not a code path of the library.

The master and clean tables are spelled out once, as CTE text that the
per-query statements start from.
"""

from __future__ import annotations

from marketpanel.schema import (
    EXCLUDED_FILE_NAMES,
    FILE_FIELD_COLUMNS,
    MASTER_COLUMNS,
    MISSING_TOKENS,
    NUMERIC_COLUMNS,
    STANDARD_HEADER,
)


def _quote(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


_TOKENS = ", ".join(_quote(t) for t in MISSING_TOKENS)
_EXCLUDED = ", ".join(_quote(t) for t in EXCLUDED_FILE_NAMES)
_NUMBER = r"^\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)\s*$"


def _field(c: str) -> str:
    return f"CASE WHEN coalesce(list_position(m, '{c}'), 0) > 0 THEN f[list_position(m, '{c}')] END AS \"{c}\""


def _num(c: str) -> str:
    v = f"TRY_CAST(regexp_extract(\"{c}\", '{_NUMBER}', 1) AS DOUBLE)"
    return f"CASE WHEN isfinite({v}) THEN {v} END AS \"{c}\""


_MASTER_SELECT = ", ".join(
    'r."Company" AS "Symbol"' if c == "Symbol" else f'r."{c}"' for c in MASTER_COLUMNS if c != "Sector"
)

# Scanned files, header alignment by name, sector join: one row per data line.
MASTER_ROWS_CTE = f"""
scanned AS (
  SELECT path, file_name, modified_at,
         CASE WHEN replace(file_name, '.csv', '') = 'MM' THEN 'M&M'
              ELSE replace(file_name, '.csv', '') END AS "Company"
  FROM price_files
  WHERE path = 'raw/' || file_name AND ends_with(file_name, '.csv')
    AND file_name NOT IN ({_EXCLUDED})
),
hmap AS (
  SELECT path, list_transform(string_split(text, ','),
           lambda x: CASE WHEN x = '%Deliverble' THEN 'Percent_Deliverable' ELSE replace(x, ' ', '_') END) AS m
  FROM price_lines WHERE line_no = 1
),
body AS (
  SELECT l.path, l.line_no, string_split(l.text, ',') AS f, s."Company", h.m
  FROM price_lines l JOIN scanned s USING (path) JOIN hmap h USING (path)
  WHERE l.line_no > 1 AND l.text <> ''
),
r AS (
  SELECT "Company", path AS src_path, line_no AS src_line, {", ".join(_field(c) for c in FILE_FIELD_COLUMNS)}
  FROM body
),
master AS (
  SELECT r."Company", cm.industry AS "Sector", {", ".join(
      'r."Company" AS "Symbol"' if c == "Symbol" else f'r."{c}"' for c in MASTER_COLUMNS if c not in ("Company", "Sector"))},
         r.src_path, r.src_line
  FROM r LEFT JOIN company_meta cm ON cm.symbol = r."Company"
)"""

_TYPED = ", ".join(
    (
        "CASE WHEN regexp_full_match(\"Date\", '\\d{4}-\\d{2}-\\d{2}') "
        "THEN CAST(try_strptime(\"Date\", '%Y-%m-%d') AS DATE) END AS \"Date\""
    )
    if c == "Date"
    else _num(c) if c in NUMERIC_COLUMNS else f'"{c}"'
    for c in MASTER_COLUMNS
)
_ALL = ", ".join(f'"{c}"' for c in MASTER_COLUMNS)

# Typing, exact-copy collapse and validation on top of MASTER_ROWS_CTE.
CLEAN_BARS_CTE = MASTER_ROWS_CTE + f""",
typed AS (SELECT {_TYPED}, src_path, src_line FROM master),
distinct_rows AS (
  SELECT {_ALL}, count(*) AS copies,
         arg_min(src_path, (src_path, src_line)) AS src_path,
         arg_min(src_line, (src_path, src_line)) AS src_line
  FROM typed GROUP BY {_ALL}
),
distinct_typed AS (SELECT {_ALL}, copies, src_path, src_line FROM distinct_rows),
invalid_flag AS (
  SELECT *, ("Company" IS NULL OR "Date" IS NULL OR "Open" IS NULL OR "High" IS NULL OR "Low" IS NULL
             OR "Close" IS NULL OR "Volume" IS NULL OR "Open" <= 0 OR "High" <= 0 OR "Low" <= 0
             OR "Close" <= 0 OR "Volume" < 0 OR "High" < "Low") AS bad
  FROM distinct_typed
),
clean AS (SELECT {_ALL}, src_path, src_line FROM invalid_flag WHERE NOT bad)"""

_MISSING_UNION = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE \"{c}\" IS NULL OR \"{c}\" IN ({_TOKENS})) AS missing, "
    f"(SELECT count(*) FROM master) AS n, {i} AS o FROM master"
    for i, c in enumerate(MASTER_COLUMNS)
)


def _half_even_pct(part: str, whole: str) -> str:
    num = f"(CAST({part} AS BIGINT) * 10000)"
    return (
        f"CASE WHEN {whole} = 0 THEN 0.0 ELSE CAST((CASE WHEN 2 * ({num} % {whole}) > {whole} THEN {num} // {whole} + 1 "
        f"WHEN 2 * ({num} % {whole}) = {whole} AND ({num} // {whole}) % 2 = 1 THEN {num} // {whole} + 1 "
        f"ELSE {num} // {whole} END) AS DOUBLE) / 100.0 END"
    )


BUILD_MASTER_SQL = f"WITH {MASTER_ROWS_CTE} SELECT {', '.join(chr(34) + c + chr(34) for c in MASTER_COLUMNS)} FROM master"

CLEAN_BARS_SQL = f"WITH {CLEAN_BARS_CTE} SELECT {_ALL} FROM clean"

COERCE_TYPES_SQL = f"WITH {MASTER_ROWS_CTE}, typed AS (SELECT {_TYPED} FROM master) SELECT * FROM typed"

DROP_DUPLICATE_ROWS_SQL = f"WITH {CLEAN_BARS_CTE} SELECT {_ALL}, copies FROM distinct_typed"

VALIDATE_ROWS_SQL = CLEAN_BARS_SQL

INVALID_ROWS_SQL = f"""WITH {CLEAN_BARS_CTE}
SELECT {_ALL},
  CASE WHEN "Company" IS NULL OR "Date" IS NULL OR "Open" IS NULL OR "High" IS NULL OR "Low" IS NULL
            OR "Close" IS NULL OR "Volume" IS NULL THEN 'null_field'
       WHEN "Open" <= 0 OR "High" <= 0 OR "Low" <= 0 OR "Close" <= 0 THEN 'non_positive_price'
       WHEN "Volume" < 0 THEN 'negative_volume'
       ELSE 'high_below_low' END AS reason
FROM invalid_flag WHERE bad"""

MISSING_VALUES_SQL = f"""WITH {MASTER_ROWS_CTE}, m AS ({_MISSING_UNION})
SELECT column_name, CAST(missing AS BIGINT) AS missing, {_half_even_pct('missing', 'n')} AS percentage
FROM m"""

DATASET_SUMMARY_SQL = f"""WITH {CLEAN_BARS_CTE}
SELECT CAST(count(*) AS BIGINT) AS row_count, 17 AS column_count,
       CAST(count(DISTINCT "Company") AS BIGINT) AS companies,
       CAST(count(DISTINCT "Sector") AS BIGINT) AS sectors,
       min("Date") AS first_date, max("Date") AS last_date
FROM clean"""

OVERVIEW_STATS_SQL = f"""WITH {CLEAN_BARS_CTE}
SELECT CAST(count(DISTINCT "Company") AS BIGINT) AS stocks,
       CAST(count(DISTINCT "Sector") AS BIGINT) AS sectors,
       CAST(count(DISTINCT year("Date")) AS BIGINT) AS years,
       CAST(count(*) AS BIGINT) AS records
FROM clean"""

_OUTLIER_UNION = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, quantile_cont(\"{c}\", 0.25) AS q1, quantile_cont(\"{c}\", 0.75) AS q3 FROM clean"
    for c in ["Open", "High", "Low", "Close", "Volume", "Turnover"]
)
_OUTLIER_COUNT = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, \"{c}\" AS v FROM clean" for c in ["Open", "High", "Low", "Close", "Volume", "Turnover"]
)

IQR_OUTLIERS_SQL = f"""WITH {CLEAN_BARS_CTE},
q AS ({_OUTLIER_UNION}),
f AS (SELECT column_name, q1, q3, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM q),
v AS ({_OUTLIER_COUNT})
SELECT f.column_name, f.q1, f.q3, f.lower, f.upper,
       CAST(count(*) FILTER (WHERE v.v < f.lower OR v.v > f.upper) AS BIGINT) AS outliers
FROM f JOIN v USING (column_name) GROUP BY ALL"""

OUTLIER_ROWS_SQL = f"""WITH {CLEAN_BARS_CTE},
q AS ({_OUTLIER_UNION}),
f AS (SELECT column_name, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM q),
v AS ({" UNION ALL ".join(f"SELECT \"Company\", \"Date\", '{c}' AS column_name, \"{c}\" AS value FROM clean" for c in ["Open", "High", "Low", "Close", "Volume", "Turnover"])})
SELECT v."Company", v."Date", v.column_name, v.value, f.lower, f.upper
FROM v JOIN f USING (column_name) WHERE v.value < f.lower OR v.value > f.upper"""

DUPLICATE_DATES_SQL = f"""WITH {CLEAN_BARS_CTE}
SELECT {_ALL}, CAST(count(*) OVER (PARTITION BY "Company", "Date") AS BIGINT) AS dup_count
FROM clean QUALIFY count(*) OVER (PARTITION BY "Company", "Date") > 1"""

_SORTED = f"""sorted AS (
  SELECT *, row_number() OVER (PARTITION BY "Company" ORDER BY "Date", src_path, src_line, "Sector" NULLS FIRST) AS rn
  FROM clean
)"""

MAX_TRADING_GAP_SQL = f"""WITH {CLEAN_BARS_CTE}, {_SORTED},
g AS (SELECT "Company", "Date", "Date" - lag("Date") OVER (PARTITION BY "Company" ORDER BY rn) AS gap FROM sorted)
SELECT "Company", CAST(max(gap) AS INT) AS max_gap_days, min("Date") FILTER (WHERE gap = mx) AS gap_end
FROM (SELECT *, max(gap) OVER (PARTITION BY "Company") AS mx FROM g)
WHERE gap IS NOT NULL GROUP BY "Company\""""

TOP_TRADING_GAPS_SQL = f"""WITH t AS ({MAX_TRADING_GAP_SQL})
SELECT CAST(row_number() OVER (ORDER BY max_gap_days DESC, "Company") AS INT) AS rank, "Company", max_gap_days, gap_end
FROM t QUALIFY rank <= 10"""

TRADING_GAPS_SQL = f"""WITH {CLEAN_BARS_CTE}, {_SORTED},
g AS (SELECT "Company", lag("Date") OVER (PARTITION BY "Company" ORDER BY rn) AS gap_start, "Date" AS gap_end FROM sorted)
SELECT "Company", gap_start, gap_end, CAST(gap_end - gap_start AS INT) AS gap_days
FROM g WHERE gap_end - gap_start >= 30"""

MISSING_BARS_SQL = f"""WITH {CLEAN_BARS_CTE},
days AS (SELECT DISTINCT "Company", "Date" FROM clean),
sent AS (SELECT DISTINCT "Company", "Date" FROM distinct_typed),
spans AS (SELECT "Company", min("Date") AS f, max("Date") AS l FROM days GROUP BY "Company"),
market AS (SELECT "Date" AS m FROM days GROUP BY "Date"
           HAVING 2 * count(*) > (SELECT count(*) FROM spans WHERE days."Date" BETWEEN f AND l)),
g AS (SELECT "Company", lag("Date") OVER (PARTITION BY "Company" ORDER BY "Date") AS p, "Date" AS d FROM days)
SELECT g."Company", min(m) AS first_missing, max(m) AS last_missing, CAST(count(*) AS BIGINT) AS missing_days,
       CAST(count(sent."Date") AS BIGINT) AS rejected_days
FROM g JOIN market ON m > p AND m < d LEFT JOIN sent ON sent."Company" = g."Company" AND sent."Date" = m
GROUP BY g."Company", p"""

_PANEL = """latest AS (SELECT * FROM clean QUALIFY row_number() OVER (PARTITION BY "Company", "Date" ORDER BY src_path DESC, src_line DESC) = 1),
ratios AS (SELECT DISTINCT symbol, date AS split_date, ratio FROM splits WHERE ratio > 0 AND isfinite(ratio)),
factors AS (SELECT "Company" AS c, "Date" AS d, coalesce(product(ratio), 1) AS f
            FROM latest LEFT JOIN ratios ON ratios.symbol = "Company" AND split_date > "Date" GROUP BY ALL),
sectors AS (SELECT "Company" AS c, min("Sector") AS s FROM clean GROUP BY ALL),
adjusted AS (SELECT "Company", s AS "Sector", "Date", "Open" / f AS "Open", "High" / f AS "High", "Low" / f AS "Low",
                    "Close" / f AS "Close", "Volume" * f AS "Volume", f AS "Split_Factor"
             FROM latest JOIN factors ON c = "Company" AND d = "Date" JOIN sectors ON sectors.c = "Company"),
panel AS (SELECT *, coalesce(("Close" > 3 * lag("Close") OVER w AND "Close" > 3 * lead("Close") OVER w)
                          OR (3 * "Close" < lag("Close") OVER w AND 3 * "Close" < lead("Close") OVER w), false) AS bad_tick
          FROM adjusted WINDOW w AS (PARTITION BY "Company" ORDER BY "Date"))"""

ANALYSIS_PANEL_SQL = f"WITH {CLEAN_BARS_CTE}, {_PANEL} SELECT * FROM panel"

PERIOD_BARS_SQL = f"""WITH {CLEAN_BARS_CTE}, {_PANEL},
b AS (SELECT "Company", period, CAST(date_trunc(period, "Date") AS DATE) AS period_start,
             arg_min("Open", "Date") FILTER (NOT bad_tick) AS "Open", max("High") FILTER (NOT bad_tick) AS "High",
             min("Low") FILTER (NOT bad_tick) AS "Low", arg_max("Close", "Date") FILTER (NOT bad_tick) AS "Close",
             sum("Volume") AS "Volume", count(*) AS trading_days
      FROM panel, (VALUES ('week'), ('month'), ('year')) p(period) GROUP BY ALL)
SELECT *, ("Close" / lag("Close") OVER (PARTITION BY "Company", period ORDER BY period_start) - 1) * 100 AS period_return
FROM b WHERE "Close" IS NOT NULL"""

CHRONOLOGY_ERRORS_SQL = f"""WITH {CLEAN_BARS_CTE},
s AS (SELECT "Company", "Date", lag("Date") OVER (PARTITION BY "Company" ORDER BY src_path, src_line, "Sector" NULLS FIRST) AS p FROM clean)
SELECT DISTINCT "Company" FROM s WHERE "Date" < p"""

OUT_OF_ORDER_ROWS_SQL = f"""WITH {CLEAN_BARS_CTE},
s AS (SELECT src_path AS path, src_line AS line_no, "Company", "Date",
             lag("Date") OVER (PARTITION BY "Company" ORDER BY src_path, src_line, "Sector" NULLS FIRST) AS previous_date
      FROM clean)
SELECT path, CAST(line_no AS BIGINT) AS line_no, "Company", "Date", previous_date FROM s WHERE "Date" < previous_date"""

COMPANY_SUMMARY_SQL = f"""WITH {CLEAN_BARS_CTE}
SELECT "Company", CAST(count(*) AS BIGINT) AS row_count, CAST(count(DISTINCT "Date") AS BIGINT) AS distinct_dates,
       min("Date") AS first_date, max("Date") AS last_date, min("Sector") AS sector
FROM clean GROUP BY "Company\""""

SECTOR_SUMMARY_SQL = f"""WITH {CLEAN_BARS_CTE}
SELECT "Sector", CAST(count(DISTINCT "Company") AS BIGINT) AS companies, CAST(count(*) AS BIGINT) AS row_count,
       min("Date") AS first_date, max("Date") AS last_date
FROM clean GROUP BY "Sector\""""

YEARLY_BAR_COUNTS_SQL = f"""WITH {CLEAN_BARS_CTE}
SELECT CAST(year("Date") AS INT) AS cal_year, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(DISTINCT "Company") AS BIGINT) AS companies
FROM clean GROUP BY 1"""

MISSING_VALUES_BY_COMPANY_SQL = f"""WITH {MASTER_ROWS_CTE},
m AS ({" UNION ALL ".join(
    f"SELECT \"Company\", '{c}' AS column_name, count(*) FILTER (WHERE \"{c}\" IS NULL OR \"{c}\" IN ({_TOKENS})) AS missing, count(*) AS n FROM master GROUP BY \"Company\""
    for c in MASTER_COLUMNS)})
SELECT "Company", column_name, CAST(missing AS BIGINT) AS missing, {_half_even_pct('missing', 'n')} AS percentage FROM m"""

EMPTY_SOURCE_AUDIT_SQL = f"""WITH {MASTER_ROWS_CTE}
SELECT s.file_name, s."Company" FROM scanned s
WHERE NOT EXISTS (SELECT 1 FROM price_lines l WHERE l.path = s.path AND l.line_no > 1 AND l.text <> '')"""

_STD = ", ".join(_quote(h) for h in STANDARD_HEADER)

SCHEMA_DRIFT_AUDIT_SQL = f"""WITH {MASTER_ROWS_CTE},
h AS (SELECT s.file_name, string_split(l.text, ',') AS hdr FROM scanned s JOIN price_lines l ON l.path = s.path AND l.line_no = 1),
std AS (SELECT [{_STD}] AS sh)
SELECT file_name, CAST(len(hdr) AS INT) AS n_fields,
       list_filter(sh, lambda x: NOT list_contains(hdr, x)) AS missing_columns,
       list_filter(hdr, lambda x: NOT list_contains(sh, x)) AS extra_columns,
       list_filter(hdr, lambda x: list_contains(sh, x)) <> list_filter(sh, lambda x: list_contains(hdr, x)) AS reordered
FROM h, std WHERE hdr <> sh"""

UNMATCHED_COMPANIES_SQL = f"""WITH {MASTER_ROWS_CTE}
SELECT "Company", CAST(count(*) AS BIGINT) AS row_count FROM master
WHERE "Company" NOT IN (SELECT symbol FROM company_meta WHERE symbol IS NOT NULL) GROUP BY "Company\""""

REPEATED_METADATA_SYMBOLS_SQL = """
SELECT symbol, CAST(count(*) AS BIGINT) AS row_count, CAST(count(DISTINCT industry) AS BIGINT) AS industries,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM company_meta c2 WHERE c2.symbol = c.symbol)) AS BIGINT) AS exact_copies
FROM company_meta c GROUP BY symbol HAVING count(*) >= 2"""

STALE_SYMBOL_AUDIT_SQL = f"""WITH {MASTER_ROWS_CTE},
sym AS (SELECT s.file_name, s."Company", {_field('Symbol').replace(' AS "Symbol"', '')} AS file_symbol
        FROM body b JOIN scanned s USING (path))
SELECT file_name, file_symbol, "Company", CAST(count(*) AS BIGINT) AS row_count FROM sym
WHERE file_symbol IS NOT NULL AND file_symbol NOT IN ({_TOKENS}) AND file_symbol <> "Company"
GROUP BY ALL"""

FILE_AUDIT_SQL = f"""WITH {CLEAN_BARS_CTE}
SELECT s.file_name,
       CAST((SELECT count(*) FROM price_lines l WHERE l.path = s.path AND l.line_no > 1 AND l.text <> '') AS BIGINT) AS data_lines,
       CAST((SELECT count(*) FROM clean c WHERE c.src_path = s.path) AS BIGINT) AS clean_rows,
       (SELECT min("Date") FROM clean c WHERE c.src_path = s.path) AS first_date,
       (SELECT max("Date") FROM clean c WHERE c.src_path = s.path) AS last_date,
       s.modified_at
FROM scanned s"""

CATEGORY_OPTIONS_SQL = f"""WITH {CLEAN_BARS_CTE},
v AS (SELECT DISTINCT 'sector' AS kind, "Sector" AS value FROM clean WHERE "Sector" IS NOT NULL
      UNION ALL SELECT DISTINCT 'company', "Company" FROM clean)
SELECT kind, value, CAST(row_number() OVER (PARTITION BY kind ORDER BY value) - 1 AS INT) AS position FROM v"""

DATE_OPTIONS_SQL = f"""WITH {CLEAN_BARS_CTE},
d AS (SELECT DISTINCT "Date" FROM clean)
SELECT "Date", strftime("Date", '%d-%b-%Y') AS label, strftime("Date", '%Y-%m-%d') AS value,
       CAST(row_number() OVER (ORDER BY "Date") - 1 AS INT) AS position,
       "Date" = (SELECT min("Date") FROM d) AS is_default_start,
       "Date" = (SELECT max("Date") FROM d) AS is_default_end
FROM d"""

SORT_BARS_SQL = f"""WITH {CLEAN_BARS_CTE}
SELECT {_ALL}, CAST(row_number() OVER (ORDER BY "Company", "Date" NULLS LAST, src_path, src_line, "Sector" NULLS FIRST) - 1 AS BIGINT) AS position
FROM clean"""

PREVIEW_SQL = f"""WITH {MASTER_ROWS_CTE}
SELECT {_ALL}, CAST(row_number() OVER (ORDER BY "Company", "Date" NULLS LAST, src_path, src_line, "Sector" NULLS FIRST) - 1 AS INT) AS position
FROM master QUALIFY position < 5"""

DAILY_RETURNS_SQL = f"""WITH {CLEAN_BARS_CTE}, {_SORTED}
SELECT {_ALL}, ("Close" / lag("Close") OVER (PARTITION BY "Company" ORDER BY rn) - 1) * 100 AS "Daily_Return"
FROM sorted"""

RETURNS_PIVOT_SQL = f"""WITH r AS ({DAILY_RETURNS_SQL})
SELECT "Date", "Company", avg("Daily_Return") AS "Daily_Return" FROM r WHERE "Daily_Return" IS NOT NULL GROUP BY 1, 2"""

PAIR_CORRELATION_SQL = f"""WITH p AS ({RETURNS_PIVOT_SQL}),
j AS (SELECT a."Company" AS company_a, b."Company" AS company_b, a."Daily_Return" AS x, b."Daily_Return" AS y
      FROM p a JOIN p b ON a."Date" = b."Date" AND a."Company" < b."Company")
SELECT company_a, company_b, CAST(count(*) AS BIGINT) AS overlap,
       CASE WHEN count(*) >= 60 AND var_pop(x) > 0 AND var_pop(y) > 0
            THEN covar_pop(x, y) / sqrt(var_pop(x) * var_pop(y)) END AS correlation
FROM j GROUP BY 1, 2"""

_KEPT = """kept AS (SELECT "Company", count(*) AS n FROM p GROUP BY 1 HAVING count(*) >= 60 AND var_pop("Daily_Return") > 0)"""

CORRELATION_MATRIX_SQL = f"""WITH p AS ({RETURNS_PIVOT_SQL}), pc AS ({PAIR_CORRELATION_SQL}), {_KEPT},
both_ways AS (SELECT company_a, company_b, overlap, correlation FROM pc
              UNION ALL SELECT company_b, company_a, overlap, correlation FROM pc)
SELECT a."Company" AS company_a, b."Company" AS company_b,
       CASE WHEN a."Company" = b."Company" THEN 1.0 ELSE coalesce(w.correlation, 0.0) END AS correlation,
       CAST(CASE WHEN a."Company" = b."Company" THEN a.n ELSE coalesce(w.overlap, 0) END AS BIGINT) AS overlap
FROM kept a CROSS JOIN kept b
LEFT JOIN both_ways w ON w.company_a = a."Company" AND w.company_b = b."Company\""""

CORRELATION_DISTANCE_SQL = f"""WITH m AS ({CORRELATION_MATRIX_SQL})
SELECT company_a, company_b, least(greatest(1 - correlation, 0.0), 2.0) AS distance FROM m WHERE company_a < company_b"""

TOP_CORRELATED_PAIRS_SQL = f"""WITH pc AS ({PAIR_CORRELATION_SQL})
SELECT CAST(row_number() OVER (ORDER BY correlation DESC, company_a, company_b) AS INT) AS rank,
       company_a, company_b, overlap, correlation
FROM pc WHERE correlation IS NOT NULL QUALIFY rank <= 10"""

NEAREST_COMPANY_SQL = f"""WITH pc AS ({PAIR_CORRELATION_SQL}),
w AS (SELECT company_a AS "Company", company_b AS nearest, correlation, overlap FROM pc WHERE correlation IS NOT NULL
      UNION ALL SELECT company_b, company_a, correlation, overlap FROM pc WHERE correlation IS NOT NULL)
SELECT "Company", nearest, correlation, overlap FROM w
QUALIFY row_number() OVER (PARTITION BY "Company" ORDER BY correlation DESC, nearest) = 1"""

SECTOR_CORRELATION_SUMMARY_SQL = f"""WITH {CLEAN_BARS_CTE}, pc AS ({PAIR_CORRELATION_SQL}),
cs AS (SELECT "Company", min("Sector") AS sector FROM clean GROUP BY 1 HAVING min("Sector") IS NOT NULL),
x AS (SELECT least(sa.sector, sb.sector) AS sector_a, greatest(sa.sector, sb.sector) AS sector_b, pc.correlation
      FROM pc JOIN cs sa ON sa."Company" = pc.company_a JOIN cs sb ON sb."Company" = pc.company_b
      WHERE pc.correlation IS NOT NULL)
SELECT sector_a, sector_b, CAST(count(*) AS BIGINT) AS pairs, avg(correlation) AS mean_correlation,
       min(correlation) AS min_correlation, max(correlation) AS max_correlation
FROM x GROUP BY 1, 2"""

CLOSE_SERIES_SQL = f"""WITH {CLEAN_BARS_CTE}
SELECT "Company", "Date", "Close" FROM clean"""

SLICE_BARS_SQL = CLEAN_BARS_SQL

SLICE_CORRELATION_SQL = PAIR_CORRELATION_SQL

QUALITY_REPORT_PARTS = {
    "summary": DATASET_SUMMARY_SQL,
    "missing": MISSING_VALUES_SQL,
    "outliers": IQR_OUTLIERS_SQL,
    "gaps": TOP_TRADING_GAPS_SQL,
}

# The standard single-merge-per-step agglomerative clustering, as a recursive
# query over the condensed distances ``edges(a, b, d)`` between leaf ids.
# Each step merges the closest pair (distances rounded to 12 decimals, ties to
# the smallest (a, b)) and names the new cluster after its smaller id.
LINKAGE_STEPS_SQL = """
WITH RECURSIVE state(step, a, b, d, w, done) AS (
  SELECT 0, a, b, d, CAST(1 AS DOUBLE), false FROM edges
  UNION ALL
  SELECT step + 1, least(x, y), greatest(x, y), {combine}, sum(w), false
  FROM (SELECT step, d, w, CASE WHEN a = mb THEN ma ELSE a END AS x, CASE WHEN b = mb THEN ma ELSE b END AS y
        FROM (SELECT *, first_value(a) OVER o AS ma, first_value(b) OVER o AS mb
              FROM state WINDOW o AS (ORDER BY round(d, 12), a, b)))
  WHERE x <> y GROUP BY step, least(x, y), greatest(x, y)
)
SELECT step, a, b, d AS height FROM state
QUALIFY row_number() OVER (PARTITION BY step ORDER BY round(d, 12), a, b) = 1
ORDER BY step"""

LINKAGE_COMBINE = {
    "average": "sum(d * w) / sum(w)",
    "complete": "max(d)",
    "single": "min(d)",
}
