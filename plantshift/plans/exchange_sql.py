"""DuckDB reference queries for the order file jobs."""

from plantshift.plans.inputs_sql import parse_day_first_date_sql

_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",]*)'
_WHOLE = "-?[0-9]+"
_MONEY = r"-?[0-9]+(\.[0-9]{1,4})?"

_WITH_RECORDS = f"""
WITH physical AS (
    SELECT file_id, unnest(texts) AS text, generate_subscripts(texts, 1) AS line_no
    FROM (SELECT file_id, regexp_split_to_array(regexp_replace(csv_text, '^' || chr(65279), ''), '\\r?\\n') AS texts
        FROM order_files)
),
split AS (
    SELECT *, CASE WHEN regexp_full_match(text || ',', '({_FIELD_PATTERN},)+') THEN [
            CASE WHEN token[1] = '"' THEN replace(token[2:-3], '""', '"') ELSE token[:-2] END
            FOR token IN regexp_extract_all(text || ',', '{_FIELD_PATTERN},')
        ] END AS fields
    FROM physical
),
files AS (
    SELECT file_id, file_name, csv_text, fields AS headers, [
            header FOR header IN ['Cost', 'Division', 'Gross Profit', 'Order Date', 'Order ID', 'Product Name',
                'Region', 'Row ID', 'Sales', 'Ship Mode', 'Units'] IF NOT list_contains(coalesce(fields, []), header)
        ] AS missing
    FROM order_files LEFT JOIN (SELECT * FROM split WHERE line_no = 1) USING (file_id)
),
cells AS (
    SELECT file_id, line_no, header, nullif(fields[list_position(headers, header)], '') AS text
    FROM (SELECT *, unnest(list_distinct(headers)) AS header FROM split JOIN files USING (file_id)
        WHERE line_no > 1 AND len(missing) = 0 AND len(fields) = len(headers))
),
good AS (
    SELECT file_id, line_no, map(list(header), list(text)) AS cell FROM cells GROUP BY ALL
    HAVING bool_and(text IS NULL OR CASE
        WHEN header = 'Row ID' THEN regexp_full_match(text, '{_WHOLE}') AND try_cast(text AS BIGINT) IS NOT NULL
        WHEN header = 'Units' THEN regexp_full_match(text, '{_WHOLE}') AND try_cast(text AS INT) IS NOT NULL
        WHEN header IN ('Sales', 'Cost', 'Gross Profit')
            THEN regexp_full_match(text, '{_MONEY}') AND try_cast(text AS DECIMAL(18, 4)) IS NOT NULL
        WHEN header = 'Order Date' THEN {parse_day_first_date_sql("text")} IS NOT NULL
        ELSE true END)
)"""

INGESTED_ORDERS = f"""{_WITH_RECORDS}
SELECT file_id, line_no::INT AS line_no, cell['Row ID']::BIGINT AS line_id, cell['Order ID'] AS order_id,
    {parse_day_first_date_sql("cell['Order Date']")} AS order_date, cell['Ship Mode'] AS ship_mode, cell['Division'] AS division,
    cell['Region'] AS region, cell['Product Name'] AS product_name, cell['Sales']::DECIMAL(18, 4) AS sales,
    cell['Units']::INT AS units, cell['Cost']::DECIMAL(18, 4) AS cost,
    cell['Gross Profit']::DECIMAL(18, 4) AS gross_profit
FROM good"""

FILE_AUDIT = f"""{_WITH_RECORDS}
SELECT file_id, file_name, coalesce(array_to_string(missing, ','), '') AS missing_columns,
    coalesce(records, 0) AS record_count, coalesce(kept, 0) AS good_records,
    coalesce(records, 0) - coalesce(kept, 0) AS bad_records,
    CASE WHEN csv_text <> '' THEN nullif(min(file_id) OVER (PARTITION BY csv_text), file_id) END AS copy_of
FROM files
    LEFT JOIN (SELECT file_id, count(*) AS records FROM physical WHERE line_no > 1 AND text <> '' GROUP BY ALL)
        USING (file_id)
    LEFT JOIN (SELECT file_id, count(*) AS kept FROM good GROUP BY ALL) USING (file_id)"""
