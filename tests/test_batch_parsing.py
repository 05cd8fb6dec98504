"""Test batch parsing of CSV tables with many numeric columns. Malformed fields are synthetic."""

import random

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.types import DoubleType, IntegerType, LongType, StructType

from shelfcast.schemas import nullable_fields
from shelfcast.sources import inputs

DOUBLE_COLUMNS = [f"x{n}" for n in range(14)]
SCHEMA = StructType(
    nullable_fields(IntegerType(), "small")
    + nullable_fields(LongType(), "big")
    + nullable_fields(DoubleType(), *DOUBLE_COLUMNS)
)


def read(spark, tmp_path, rows):
    path = tmp_path / "numbers.csv"
    path.write_text("\n".join(",".join(row) for row in [SCHEMA.names, *rows]))
    return inputs.read_table(spark, str(path), SCHEMA)


def test_batch_parsing_matches_per_field_parsing(spark, tmp_path, monkeypatch, capsys):
    rng = random.Random(0)
    edge_cases = [
        "",
        "NA",
        "NaN",
        "-0",
        "-0.0",
        "+3",
        "3.",
        "-.5",
        "1e-5",
        "1.0E7",
        "007",
        "9" * 30,
    ]
    rows = [["-3.0", str(2**63 - 1), *edge_cases, "0.1", "0." + "3" * 24]]
    rows += [
        [str(-n), f"{n:018}", *(repr(rng.gauss(0, 9)) for _ in DOUBLE_COLUMNS)]
        for n in range(300)
    ]
    batch_parsed_df = read(spark, tmp_path, rows)
    batch_parsed_df.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
    actual = repr(batch_parsed_df.collect())
    monkeypatch.setattr(inputs, "MAX_NUMBERS_BY_ROW", len(SCHEMA))
    assert actual == repr(read(spark, tmp_path, rows).collect())


def test_batch_parse_error_reports_column_and_value(spark, tmp_path):
    with pytest.raises(
        SparkRuntimeException, match="small holds '2147483648', which is no int"
    ):
        read(spark, tmp_path, [["2147483648"] * len(SCHEMA)]).collect()
