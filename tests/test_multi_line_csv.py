"""All files in these tests are synthetic, and the malformed ones are corrupted deliberately."""

from __future__ import annotations

import csv
import random

import pytest

from tests.support import assert_same_rows, settings, collect_tuples
from txlake.errors import MalformedFileError, SchemaError
from txlake.sources.csv_records import assemble_records
from txlake.sources.text_formats import read_multi_line_csv

SMALL_SPLITS_CONF = {
    "spark.sql.files.maxPartitionBytes": "1024",
    "spark.sql.files.openCostInBytes": "0",
}


def test_parallel_read_matches_sequential_parsing(spark, tmp_path, as_if_large):
    rng = random.Random(5)
    values = [
        None,
        *(
            "".join(rng.choices('\n\n\r""",\\ a#\x00é', k=rng.randrange(9)))
            for _ in range(400)
        ),
    ]
    rows = [(str(row_id), *rng.choices(values, k=2)) for row_id in range(1_200)]
    # Values that span several input splits: one with no quotes, and one where every line swaps the parser's quote state.
    rows[300], rows[700] = ("plain", "a,b,c\n" * 700, ""), (
        "swaps",
        '"\n' * 1_500,
        "\n",
    )
    for file_name, file_rows, line_terminator in (
        ("a.csv", rows[:1_000], "\r\n"),
        ("b.csv", rows[1_000:], "\r\r\n"),
        ("c.csv", [], ""),
    ):
        with open(tmp_path / file_name, "w", newline="", encoding="utf-8-sig") as file:
            writer = csv.writer(
                file, quoting=csv.QUOTE_NOTNULL, lineterminator=line_terminator
            )
            writer.writerows(
                [[], [" id", "first\r\n", "second"], *file_rows[:5], [], *file_rows[5:]]
            )
    with settings(spark, SMALL_SPLITS_CONF):
        assert spark.read.text(str(tmp_path / "a.csv")).rdd.getNumPartitions() > 20
        actual_df, row_count = read_multi_line_csv(
            spark, str(tmp_path), ["id"], trust_quotes=True
        )
    assert (actual_df.columns, row_count) == (["id", "first", "second"], len(rows))
    assert_same_rows(actual_df, rows)


def test_quote_inside_unquoted_field_is_literal(spark, tmp_path):
    (tmp_path / "feed.csv").write_text(
        'id,name,day\n1,5" disks,\n"2\n",a,b\n3,"Acme,\nSur",7"'
    )
    df, _ = read_multi_line_csv(spark, str(tmp_path))
    assert sorted(collect_tuples(df)) == [
        ("1", '5" disks', None),
        ("2\n", "a", "b"),
        ("3", "Acme,\nSur", '7"'),
    ]


@pytest.mark.parametrize(
    ("lines", "problem"),
    [
        (
            '1,"Acme,c1\n2,Beta,c2\n3,"Gamma,c3\n4,Delta,c4',
            "line 4: text follows a closing quote",
        ),
        (
            '1,"Acme,c1\n2,Beta,c2\n3,Gamma",c3\n4,Delta,c4',
            "line 2: a quoted value swallows",
        ),
        ('1,Acme,c1\n2,"Beta,c2\n3,Gamma,c3', "line 4: the file ends inside quotes"),
        ('1,Acme,c1\n2,"Beta\nSur"', "line 3: the record doesn't hold 3 fields"),
    ],
)
def test_stray_quotes_raise_instead_of_merging_records(spark, tmp_path, lines, problem):
    (tmp_path / "feed.csv").write_text(f"id,name,company_id\n{lines}\n")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "24"}):
        with pytest.raises(MalformedFileError, match=f"feed.csv, {problem}"):
            read_multi_line_csv(spark, str(tmp_path))


def test_oversized_records_and_mismatched_headers_are_rejected(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="nowhere"):
        read_multi_line_csv(spark, str(tmp_path / "nowhere"))
    (tmp_path / "a.csv").write_text('id,name\n1,"' + "long\n" * 50 + '"\n')
    with pytest.raises(MalformedFileError, match="line 2: a record exceeds 100 bytes"):
        assemble_records(
            spark.read.text(str(tmp_path), lineSep="\n"), max_record_bytes=100
        )
    (tmp_path / "b.csv").write_text("name,id\n")
    with pytest.raises(SchemaError, match="disagree"):
        read_multi_line_csv(spark, str(tmp_path))
