"""Tests for reading raw text files. All input lines, valid or malformed, are synthetic."""

import gzip
import re
import threading
from itertools import product

import pytest
from pyspark.sql import Observation

from tastemap.plans import ingestion
from tastemap.runtime import create_small_df
from tastemap.sources.layouts import DIALECT_A, DIALECT_B, infer_dialect
from tastemap.sources.text_files import parse_lines, read_lines, read_rows
from tests.support import assert_same_rows

# Maps each input line to its expected (user_id, movie_id, rating, ts, fault).
RATING_LINES = {
    "1::2::3.5::4": (1, 2, 3.5, 4, None),
    " +007 ::-2::6::9223372036854775807": (7, -2, 6.0, 2**63 - 1, None),
    "::::::": (None, None, None, None, None),
    " \t": (None, None, None, None, "blank"),
    "1::2": (1, 2, None, None, "too_few_fields"),
    "1,2,3,4": (None, None, None, None, "too_few_fields"),
    "1::2::3::4::": (1, 2, 3.0, 4, "too_many_fields"),
    "1:::2::3::4": (1, None, 3.0, 4, "bad_number"),
    "1.0::2::nan::4": (None, 2, None, 4, "bad_number"),
    "1::2::1e3::9223372036854775808": (1, 2, None, None, "bad_number"),
    '"1::2::4,5::\t4': (None, 2, None, None, "bad_number"),
    "٣::2::3.:: ": (None, 2, None, None, "bad_number"),
}


def test_parses_each_field_independently(spark, tmp_path):
    (tmp_path / "ratings.dat").write_text("\n".join(RATING_LINES), encoding="utf-8")
    parsed_df = parse_lines(
        read_lines(spark, tmp_path, DIALECT_B.ratings), DIALECT_B.ratings
    )
    assert {
        line: tuple(fields) for line, *fields in parsed_df.collect()
    } == RATING_LINES


def test_numeric_parsing_matches_reference_implementation(spark):
    texts = [
        "".join(chars)
        for length in range(5)
        for chars in product("019+-. \t\x00\x7fed٣", repeat=length)
    ]
    texts += [
        str(sign * 2**bits + offset)
        for sign in (1, -1)
        for bits in (31, 63)
        for offset in (-1, 0)
    ]

    def parse_expected_int(text, bits):
        is_valid_int = (
            re.fullmatch(" *[+-]?[0-9]+ *", text) and -(2**bits) <= int(text) < 2**bits
        )
        return int(text) if is_valid_int else None

    def parse_column(layout, column):
        lines_df = create_small_df(
            spark, (("::".join([text] * 4),) for text in texts), "line STRING"
        )
        return [
            value for (value,) in parse_lines(lines_df, layout).select(column).collect()
        ]

    assert parse_column(DIALECT_B.users, "age") == [
        parse_expected_int(text, 31) for text in texts
    ]
    assert parse_column(DIALECT_B.ratings, "ts") == [
        parse_expected_int(text, 63) for text in texts
    ]
    expected_ratings = [
        float(text) if re.fullmatch(r" *[+-]?[0-9]+(\.[0-9]+)? *", text) else None
        for text in texts
    ]
    assert parse_column(DIALECT_B.ratings, "rating") == expected_ratings


def test_observation_counts_malformed_lines_during_read(spark, tmp_path):
    (tmp_path / "ratings.dat").write_text("\n".join(RATING_LINES), encoding="utf-8")
    observation = Observation()
    assert (
        len(ingestion.read_ratings_colon(spark, tmp_path, observation).collect()) == 11
    )
    assert observation.get == {"n_rows": 11, "n_malformed": 8}


def test_logs_malformed_count_without_observation(spark, tmp_path, caplog):
    (tmp_path / "ratings.dat").write_text("\n".join(RATING_LINES), encoding="utf-8")
    existing_threads = set(threading.enumerate())
    ratings_df = ingestion.read_ratings_colon(spark, tmp_path)
    (logging_thread,) = set(threading.enumerate()) - existing_threads
    ratings_df.collect()
    logging_thread.join(timeout=60)
    assert "8 of 11 rows came from malformed lines" in caplog.text


def test_reads_movie_files_as_latin_1_with_literal_quotes(spark, tmp_path):
    lines = '1::Amélie::Comedy|Sci-Fi\r\n2::"Open quote::unknown|comedy\r\n'
    (tmp_path / "movies.dat").write_bytes(lines.encode("latin-1"))
    movies_df = ingestion.read_movies_colon(spark, tmp_path)
    rows = movies_df.select(
        "title", "genre_comedy", "genre_scifi", "genre_unknown"
    ).collect()
    assert_same_rows(rows, [("Amélie", 1, 1, 0), ('"Open quote', 0, 0, 0)])


def test_invalid_utf_8_byte_becomes_replacement_character(spark, tmp_path):
    (tmp_path / "u.user").write_bytes(b"1|30|F|caf\xe9|00123\n")
    assert ingestion.read_users_pipe(spark, tmp_path).collect() == [
        (1, 30, "F", "caf\ufffd", "00123")
    ]


def test_reads_directory_of_compressed_part_files(spark, tmp_path):
    (tmp_path / "u1.base").mkdir()
    for index in range(2):
        (tmp_path / "u1.base" / f"part-{index}.gz").write_bytes(
            gzip.compress(f"{index}\t2\t3\t4\n".encode())
        )
    assert_same_rows(
        ingestion.read_ratings_tab(spark, tmp_path).collect(),
        [(0, 2, 3.0, 4), (1, 2, 3.0, 4)],
    )


@pytest.mark.parametrize(
    "layout", ingestion.ALL_LAYOUTS, ids=lambda layout: layout.file_name
)
def test_text_files_and_raw_line_tables_yield_same_rows(
    spark, awkward_dir, awkward_files_dir, layout
):
    text_df, table_df = (
        read_rows(spark, input_dir, layout)
        for input_dir in (awkward_files_dir, awkward_dir)
    )
    assert_same_rows(text_df.collect(), table_df.collect())


def test_missing_file_error_includes_file_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="u1.base"):
        ingestion.read_ratings_tab(spark, tmp_path)


@pytest.mark.parametrize(
    "folder", ["ml-1m", "hdfs://store/data/ML_1M/", "C:\\data\\1m\\"]
)
def test_infers_double_colon_dialect_from_folder_name(folder):
    assert infer_dialect(folder) is DIALECT_B


@pytest.mark.parametrize("folder", ["ml-100k", "/data/ml-1m/older", "ratings-1m"])
def test_defaults_to_tab_and_pipe_dialect(folder):
    assert infer_dialect(folder) is DIALECT_A
