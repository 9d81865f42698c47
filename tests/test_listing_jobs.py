"""Test the listing jobs on real CSV files. All listings, including the corrupt ones, are synthetic."""

from pathlib import Path

import pandas as pd
import pyarrow.parquet as pq
import pytest

from tallyroom.plans.listings import jobs, sql
from tallyroom.schemas import LISTINGS
from tallyroom.sources.journal import Journal
from tallyroom.sources.tables import read_table
from tests.awkward import LISTING_HEADER
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    sample_data_path,
    collect_tuples,
)


def write_crawl_files(directory: Path, *contents: str) -> str:
    directory.mkdir()
    for index, text in enumerate(contents):
        (directory / f"crawl-{index}.csv").write_bytes(text.encode())
    return str(directory)


def test_clean_crawl_on_csv_directory_matches_sql_on_archive(spark, tmp_path):
    data_dir = sample_data_path("sf0.001")
    records = (
        pq.read_table(f"{data_dir}/listings_csv.parquet")
        .to_pandas()
        .sort_values("line_no")
    )
    source = write_crawl_files(
        tmp_path / "in",
        *("\n".join(file.content) + "\n" for _, file in records.groupby("file_id")),
    )
    assert_matches_sql(
        jobs.clean_crawl(spark, source, str(tmp_path / "out")),
        sql.CLEAN_LISTINGS,
        data_dir,
    )


def test_clean_crawl_writes_export_views_and_reports(spark, tmp_path):
    source = write_crawl_files(
        tmp_path / "in",
        f'{LISTING_HEADER}\r\n1,Hat,4.5,101\r\n\r\n2,Cap,3,x,60,Loom,Old,S,"so\nso"\r\n',
        f'{LISTING_HEADER}\n,,,,,,,,,\n2,Cap,3,NA,60,Loom,Old,,"so\nso"\n3,Bag',
    )
    jobs.clean_crawl(spark, source, str(tmp_path / "out"))
    run = Journal(spark, str(tmp_path / "out")).latest()

    (export_path,) = Path(run.path("cleaned.csv")).glob("*.csv")
    assert export_path.read_text().splitlines()[:2] == [
        f",{LISTING_HEADER},Sale",
        "0,1,Hat,4.5,101,0.0,Unknown Seller,No Information,,,No Sale",
    ]
    assert pd.read_csv(export_path, index_col=0).Sale.to_dict() == {
        0: "No Sale",
        1: "Mega Sale",
        3: "No Sale",
    }
    assert collect_tuples(run.read("malformed")) == [(2, 1, ",,,,,,,,,")]
    assert_same_rows(run.read("shape"), [("before", 4, 9), ("after", 3, 9)])
    missing_counts = run.read("missing_cells").where("column_name = 'variations'")
    assert_same_rows(
        missing_counts, [("before", "variations", 3), ("after", "variations", 1)]
    )
    assert collect_tuples(run.read("top_rated").select("seq", "seller_name")) == [
        (0, "Unknown Seller")
    ]
    tail_df = run.read("head_and_tail").where("side = 'tail' AND place = 4")
    assert collect_tuples(tail_df.select("seq", "discount")) == [(3, None)]
    assert (
        run.read("column_types")
        .where("column_name = 'ratings_count'")
        .first()
        .inferred_type
        == "string"
    )
    assert run.read("ratings").columns == ["seq", "product_id", "title", "rating"]


def test_clean_crawl_infers_columns_from_header(spark, tmp_path):
    header = ",".join(["Price", *reversed(LISTING_HEADER.split(","))])
    source = write_crawl_files(
        tmp_path / "in", f"{header}\n9.5,,,,,25,1,4,Hat,A-1\n10,,,,,,1,4,Hat,A-1\n"
    )
    cleaned = jobs.clean_crawl(spark, source, str(tmp_path / "out"), fields=None)
    expected = [
        (9.5, "A-1", "Unknown Seller", "Special Offer"),
        (10.0, "A-1", "Unknown Seller", "No Sale"),
    ]
    assert_same_rows(
        cleaned.select("price", "product_id", "seller_name", "sale"), expected
    )


def test_clean_crawl_reads_by_name_and_exports_original_headers_by_default(
    spark, tmp_path
):
    headers = [
        "Price (EUR)",
        *reversed(LISTING_HEADER.replace("product_id", "Product ID").split(",")),
    ]
    source = write_crawl_files(
        tmp_path / "in", f"{','.join(headers)}\n9.5,,,,,25,1,4,Hat,7\n"
    )
    cleaned = jobs.clean_crawl(spark, source, str(tmp_path / "out"))
    assert collect_tuples(
        cleaned.select("price_eur", "product_id", "title", "sale")
    ) == [(9.5, 7, "Hat", "Special Offer")]
    (export_path,) = (tmp_path / "out").glob("*/cleaned.csv/*.csv")
    assert export_path.read_text().splitlines()[0] == ",".join(["", *headers, "Sale"])


def test_clean_crawl_raises_on_missing_required_column(spark, tmp_path):
    source = write_crawl_files(
        tmp_path / "in", LISTING_HEADER.replace("discount", "rebate") + "\n1,Hat\n"
    )
    with pytest.raises(ValueError, match="no file has a column discount"):
        jobs.clean_crawl(spark, source, str(tmp_path / "out"))


def test_combine_files_unions_by_exact_column_name(spark, tmp_path, as_if_large):
    first_csv = 'title,rating\n"Hat\nred",4\nx,1,2\n"open,3\nBag,2\n'
    contents = first_csv, '"title",No. (a)\n', "rating,Title,title\n4.5,T,Cap\n"
    combined = jobs.combine_files(
        spark, write_crawl_files(tmp_path / "in", *contents), str(tmp_path / "out")
    )
    expected = [
        (0, "Hat\nred", 4.0, None, None),
        (1, "Bag", 2.0, None, None),
        (2, "Cap", 4.5, None, "T"),
    ]
    assert_same_rows(combined, expected)

    run = Journal(spark, str(tmp_path / "out")).latest()
    assert_same_rows(run.read("malformed"), [(1, 3, "x,1,2"), (1, 4, '"open,3')])
    expected_types = [
        ("title", "string"),
        ("rating", "double"),
        ("No. (a)", "double"),
        ("Title", "string"),
    ]
    assert_same_rows(
        run.read("column_types").select("title", "inferred_type"), expected_types
    )
    missing_columns = [
        (1, "No. (a)"),
        (1, "Title"),
        (2, "rating"),
        (2, "Title"),
        (3, "No. (a)"),
    ]
    assert_same_rows(run.read("lacking_columns"), missing_columns)


def test_export_round_trips_with_inferred_schema(spark, tmp_path):
    listings = read_table(spark, sample_data_path("sf0.001"), LISTINGS)
    jobs.export_listings(listings, str(tmp_path / "export"))
    source = str(tmp_path / "export/listings.csv")
    imported = jobs.import_crawl(spark, source, str(tmp_path / "out"), fields=None)
    assert imported.dtypes == [
        ("seq", "bigint"),
        ("column_1", "bigint"),
        *listings.dtypes[1:],
    ]
    assert imported.count() == listings.count()


def test_export_overwrites_previous_output(spark, tmp_path):
    jobs.export_listings(
        spark.range(50).selectExpr("id AS row_no", "'old' AS title"), str(tmp_path)
    )
    exported = jobs.export_listings(
        spark.range(1).selectExpr("id AS row_no", "'new' AS title"), str(tmp_path)
    )
    assert collect_tuples(exported) == [(0, "new")]
    part_files = (tmp_path / "listings.csv").rglob("*.csv")
    assert (
        "".join(path.read_text().removeprefix(",title\n") for path in part_files)
        == "0,new\n"
    )
