"""Reference DuckDB SQL for the listing queries, run against views named after the tables."""

from tallyroom.schemas import LISTING_FIELDS
from tallyroom.sources.csv_lenient import NULL_MARKERS
from tallyroom.sources.sql import split_fields_sql, cast_field_sql

_COLUMN_NAMES = [field.name for field in LISTING_FIELDS]
_DATA_COLUMNS = ", ".join(_COLUMN_NAMES)
_STRING_COLUMNS = [field.name for field in LISTING_FIELDS if field.type == "string"]

_LISTINGS_NAN_AS_NULL = """(SELECT * REPLACE (
    CASE WHEN NOT isnan(rating) THEN rating END AS rating,
    CASE WHEN NOT isnan(discount) THEN discount END AS discount) FROM listings)"""

_SALE_LABEL = """CASE WHEN discount > -1 AND discount <= 0 THEN 'No Sale'
    WHEN discount > 0 AND discount <= 20 THEN 'Limited Offer'
    WHEN discount > 20 AND discount <= 50 THEN 'Special Offer'
    WHEN discount > 50 AND discount <= 100 THEN 'Mega Sale' END"""

_RECORDS = f"""(
    SELECT file_id, line_no, list_transform(written, lambda f: CASE WHEN f NOT IN {NULL_MARKERS} THEN f END) AS cells
    FROM (SELECT *, {split_fields_sql("content")} AS written FROM listings_csv WHERE line_no <> 0 AND content <> '')
    WHERE len(written) <= 9)"""

_TYPED_CELLS = ", ".join(
    f"{cast_field_sql(f'cells[{ordinal}]', field.type)} AS {field.name}"
    for ordinal, field in enumerate(LISTING_FIELDS, 1)
)


def _fill_missing_sql(rows: str, order: str) -> str:
    return f"""(SELECT * REPLACE (
        coalesce(discount, 0) AS discount,
        coalesce(seller_name, 'Unknown Seller') AS seller_name,
        coalesce(seller_information, 'No Information') AS seller_information,
        last_value(variations IGNORE NULLS) OVER (ORDER BY {order}) AS variations) FROM {rows})"""


def _clean_sql(rows: str, order: str) -> str:
    return f"SELECT min({order}) AS {order}, {_DATA_COLUMNS}, {_SALE_LABEL} AS sale FROM {_fill_missing_sql(rows, order)} GROUP BY {_DATA_COLUMNS}"


def _column_profile_sql(name: str) -> str:
    numeric_expr = (
        f"{name}::DOUBLE"
        if name in ("rating", "ratings_count", "discount")
        else "NULL::DOUBLE"
    )
    length_expr = f"length({name})" if name in _STRING_COLUMNS else "NULL"
    return f"""SELECT '{name}' AS column_name, count(*) AS row_count, count(*) - count({name}) AS missing_count,
        count(DISTINCT {name}) AS distinct_count, min({numeric_expr}) AS min_value, max({numeric_expr}) AS max_value,
        avg({numeric_expr}) AS mean_value, max({length_expr})::INT AS max_length FROM {_LISTINGS_NAN_AS_NULL}"""


CLEANED_LISTINGS = _clean_sql(_LISTINGS_NAN_AS_NULL, "row_no")

TYPED_RECORDS = f"SELECT file_id, line_no, {_TYPED_CELLS} FROM {_RECORDS}"

READ_LISTINGS_CSV = f"SELECT row_number() OVER (ORDER BY file_id, line_no) - 1 AS seq, {_TYPED_CELLS} FROM {_RECORDS}"

CLEAN_LISTINGS = _clean_sql(f"({READ_LISTINGS_CSV})", "seq")

INFER_LISTING_TYPES = f"""
WITH columns AS (SELECT unnest(range(1, 10))::INT AS ordinal, unnest({_COLUMN_NAMES}) AS column_name),
cells AS (SELECT unnest(range(1, 10)) AS place, unnest(cells) AS cell FROM {_RECORDS}),
counts AS (
    SELECT ordinal, column_name, count(place) - count(cell) AS missing_count,
        count({cast_field_sql("cell", "bigint")}) AS whole_count,
        count({cast_field_sql("cell", "double")}) - whole_count AS fraction_count,
        count(cell) - whole_count - fraction_count AS text_count
    FROM columns LEFT JOIN cells ON place = ordinal GROUP BY ordinal, column_name)
SELECT ordinal, column_name,
    CASE WHEN text_count > 0 THEN 'string' WHEN whole_count > 0 AND fraction_count = 0 THEN 'bigint'
        ELSE 'double' END AS inferred_type,
    missing_count, whole_count, fraction_count, text_count
FROM counts"""

_EMPTY_AS_NULL = ", ".join(f"nullif({name}, '') AS {name}" for name in _STRING_COLUMNS)

EXPORT_LISTINGS_CSV = (
    f"SELECT * REPLACE ({_EMPTY_AS_NULL}) FROM {_LISTINGS_NAN_AS_NULL}"
)

LISTINGS_HEAD_AND_TAIL = f"""
SELECT side, row_number() OVER (PARTITION BY side ORDER BY row_no)::INT AS place, row_no, {_DATA_COLUMNS} FROM (
    (SELECT 'head' AS side, * FROM {_LISTINGS_NAN_AS_NULL} ORDER BY row_no LIMIT 5)
    UNION ALL
    (SELECT 'tail', * FROM {_LISTINGS_NAN_AS_NULL} ORDER BY row_no DESC LIMIT 5))"""

LISTINGS_SHAPE = "SELECT count(*) AS row_count, 9 AS column_count FROM listings"

LISTINGS_NULL_MASK = f"SELECT row_no, {', '.join(f'{name} IS NULL AS {name}' for name in _COLUMN_NAMES)} FROM {_LISTINGS_NAN_AS_NULL}"

PROFILE_LISTINGS = " UNION ALL ".join(map(_column_profile_sql, _COLUMN_NAMES))

LISTING_RATINGS = (
    f"SELECT row_no, product_id, title, rating FROM {_LISTINGS_NAN_AS_NULL}"
)

TOP_RATED_LISTINGS = (
    f"SELECT * FROM {_LISTINGS_NAN_AS_NULL} WHERE rating >= 4.5 AND ratings_count > 100"
)

LABEL_LISTING_SALES = f"""
SELECT row_no, product_id, discount, seller_name, seller_information, {_SALE_LABEL} AS sale
FROM {_fill_missing_sql(_LISTINGS_NAN_AS_NULL, "row_no")}"""

FILL_LISTING_MEDIANS = f"""
SELECT row_no, product_id,
    coalesce(rating, median(rating) OVER ()) AS rating,
    coalesce(ratings_count::DOUBLE, median(ratings_count::DOUBLE) OVER ()) AS ratings_count,
    coalesce(discount, median(discount) OVER ()) AS discount
FROM {_LISTINGS_NAN_AS_NULL}"""

DROP_INCOMPLETE_LISTINGS = f"""
SELECT * FROM (SELECT * EXCLUDE (what_customers_said) FROM {_LISTINGS_NAN_AS_NULL}) WHERE COLUMNS(*) IS NOT NULL"""

FILL_VARIATIONS_FORWARD = """
SELECT row_no, product_id, last_value(variations IGNORE NULLS) OVER so_far AS variations,
    max(row_no) FILTER (listings.variations IS NOT NULL) OVER so_far AS source_row_no
FROM listings WINDOW so_far AS (ORDER BY row_no)"""

DEDUP_LISTINGS_KEEP_FIRST = f"""
SELECT min(row_no) AS row_no, {_DATA_COLUMNS}, count(*) AS copies FROM {_LISTINGS_NAN_AS_NULL} GROUP BY {_DATA_COLUMNS}"""

LISTINGS_CLEANING_EFFECT = f"""
WITH unfilled AS (SELECT count(*) FROM {_fill_missing_sql(_LISTINGS_NAN_AS_NULL, "row_no")} WHERE variations IS NULL)
SELECT count(*) AS rows_before, (SELECT count(*) FROM ({CLEANED_LISTINGS})) AS rows_after, 9 AS column_count,
    count(*) - count(discount) AS discounts_filled,
    count(*) - count(seller_name) AS seller_names_filled,
    count(*) - count(seller_information) AS seller_information_filled,
    count(*) - count(variations) - (FROM unfilled) AS variations_filled,
    (FROM unfilled) AS variations_unfilled
FROM {_LISTINGS_NAN_AS_NULL}"""

SELLER_SALE_SUMMARY = f"""
SELECT seller_name, sale, count(*) AS listing_count,
    count(*) FILTER (rating >= 4.5 AND ratings_count > 100) AS top_rated_count,
    avg(discount) AS avg_discount, avg(rating) AS avg_rating
FROM ({CLEANED_LISTINGS}) GROUP BY ALL"""
