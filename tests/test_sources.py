import csv
import datetime
import random
from collections import Counter
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from reviewlens.operators.detections import explode_checkpoints
from reviewlens.operators.skew import KeyFilter
from reviewlens.plans.followups import timeline_fill
from reviewlens.sources import files, stored, versions
from reviewlens.sources.bundles import publish_bundle, read_published
from reviewlens.sources.conform import MissingColumnError, union_deliveries
from reviewlens.sources.csv import read_tagged_comments, read_text_csv, write_csv
from reviewlens.sources.detector_files import read_checkpoint_files, read_documents
from reviewlens.sources.schemas import REPOSITORY_COLUMNS
from reviewlens.sources.scratch import (
    CHECKPOINT_SETTING,
    materialize,
    new_scratch_path,
    get_checkpoint_dir,
)
from reviewlens.sources.stored import AppendTable, KeyedTable
from reviewlens.sources.tables import read_cached, read_table
from reviewlens.sources.versions import VersionedFolder
from tests.support import create_df, count_scanned_rows, collect_row_counts

SPARK_EXCEPTIONS = (PySparkException, Py4JJavaError)


def create_failing_df(spark):
    """Return a DataFrame that raises an error partway through evaluation."""
    return spark.range(100).selectExpr("if(id < 99, id, raise_error('stopped')) AS id")


@pytest.fixture(scope="module")
def nasty_rows():
    rng = random.Random(1)
    tokens = [*'"",\\\r\n \t\x00#é\ufeff\u2028\x85😀', "\r\n", "NA", "null", "007"]
    texts = ("".join(rng.choices(tokens, k=rng.randint(0, 5))) for _ in range(9000))
    rows = list(zip(texts, texts, texts))
    return [*rows, ("", "", ""), ("x", 'long "line"\n' * 20_000, "y")]


def test_csv_round_trip(spark, tmp_path, nasty_rows):
    write_csv(
        create_df(spark, "a string, b string, c string", nasty_rows), f"{tmp_path}/out"
    )
    assert collect_row_counts(read_text_csv(spark, f"{tmp_path}/out")) == Counter(
        nasty_rows
    )


@pytest.mark.parametrize("line_ending", ["\n", "\r\n"])
@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_reads_csv_from_stdlib_writer(
    spark, tmp_path, nasty_rows, line_ending, quoting
):
    with open(tmp_path / "in.csv", "w", newline="", encoding="utf-8-sig") as file:
        writer = csv.writer(file, lineterminator=line_ending, quoting=quoting)
        writer.writerows([("a", "b.b", "c"), *nasty_rows])
    df = read_text_csv(spark, f"{tmp_path}/in.csv", required=["c", "a"])
    assert df.columns == ["a", "b.b", "c"]
    assert collect_row_counts(df) == Counter(nasty_rows)


def test_crlf_is_recognised_after_quoted_header(spark, tmp_path):
    (tmp_path / "in.csv").write_bytes(b'"a","b"\r\n"x",NA\r\n')
    assert read_text_csv(spark, str(tmp_path)).collect() == [("x", "NA")]


def test_reads_mixed_line_endings_across_records_and_files(spark, tmp_path):
    (tmp_path / "1.csv").write_bytes(b"a,b\r\n" + b"1,x\n" * 100)
    (tmp_path / "2 b.csv").write_bytes(b'a,b\n2,y\r\n3,"z\r"\r\n\r\n4,"\r\n\n"')
    expected = {("1", "x"): 100, ("2", "y"): 1, ("3", "z\r"): 1, ("4", "\r\n\n"): 1}
    assert collect_row_counts(read_text_csv(spark, str(tmp_path))) == expected


# Synthetic records, deliberately malformed.
@pytest.mark.parametrize(
    "record", [b"1,2,3", b"1", b'1,"open\n3,4', b'1,"x"y', b"1,\xff"]
)
def test_rejects_malformed_csv_record(spark, tmp_path, record):
    (tmp_path / "in.csv").write_bytes(b"a,b\n" + b"0,0\n" * 5000 + record + b"\n5,6\n")
    with pytest.raises(SPARK_EXCEPTIONS, match=r"Malformed CSV in \S*in.csv"):
        read_text_csv(spark, str(tmp_path)).count()


def test_key_lookup_on_sorted_table_skips_most_rows(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), "pr_id long", sorted_by="pr_id")
    for _ in range(2):
        table.append(
            spark.range(500_000, numPartitions=2).selectExpr("id % 50000 AS pr_id")
        )
    df = table.read(KeyFilter(create_df(spark, "pr_id long", [7, 49_000])).seek)
    assert collect_row_counts(df) == {(7,): 20, (49_000,): 20}
    assert 40 <= count_scanned_rows(df) <= 20_000


def test_rejects_csv_missing_required_column(spark, tmp_path):
    (tmp_path / "in.csv").write_text("pr_id,agent\n1,Devin\n")
    with pytest.raises(MissingColumnError, match="id_inline"):
        read_tagged_comments(spark, str(tmp_path))


def test_rejects_csv_files_with_mismatched_headers(spark, tmp_path):
    (tmp_path / "1.csv").write_text("a,b\n1,2\n")
    (tmp_path / "2.csv").write_text("b,a\n2,1\n")
    with pytest.raises(SPARK_EXCEPTIONS):
        read_text_csv(spark, str(tmp_path)).collect()


def test_union_deliveries_uses_first_available_candidate_column(spark):
    deliveries = [
        create_df(
            spark, "id long, repository_id long, base_repo_id long", [(1, None, 10)]
        ),
        create_df(spark, "repository_id long, id long", [(20, 2)]),
    ]
    union_df = union_deliveries(deliveries, "repo_id", REPOSITORY_COLUMNS)
    assert set(collect_row_counts(union_df)) == {
        (1, 10, "base_repo_id"),
        (2, 20, "repository_id"),
    }
    with pytest.raises(
        MissingColumnError, match="'repo_id', 'base_repo_id', 'repository_id'"
    ):
        union_deliveries([spark.range(1)], "repo_id", REPOSITORY_COLUMNS)


def test_read_table_resolves_aliases_and_casts_types(spark, tmp_path):
    source_data = {
        "id": pa.array([1], pa.int32()),
        "pull_request_review_id": [2.0],
        "user": ["ann"],
        "author_association": ["User"],
        "body": ["fix"],
        "created_at": [datetime.datetime(2025, 1, 1, 23)],
        "extra": [True],
    }
    pq.write_table(pa.table(source_data), tmp_path / "pr_review_comments_v2.parquet")
    comment = read_table(spark, str(tmp_path), "pr_review_comments").first().asDict()
    created_at = datetime.datetime.fromisoformat(comment.pop("created_at"))
    assert created_at == datetime.datetime(2025, 1, 1, 23, tzinfo=datetime.timezone.utc)
    assert comment == {
        **{
            "id": 1,
            "pull_request_review_id": 2,
            "user_login": "ann",
            "user_type": "User",
        },
        **{"body": "fix", "extra": True},
    }


def test_only_detector_tables_are_optional(spark, tmp_path):
    assert read_table(spark, str(tmp_path), "detector_checkpoints").count() == 0
    with pytest.raises(FileNotFoundError, match="pr_reviews"):
        read_table(spark, str(tmp_path), "pr_reviews")


def test_timeline_without_seq_column_uses_file_order(spark, tmp_path):
    (tmp_path / "pr_timeline.parquet").mkdir()
    timestamps_by_file = {
        "a": ["1970-01-01T00:00:09Z", None, "1970-01-01T00:00:05Z"],
        "b": [None],
    }
    for name, timestamps in timestamps_by_file.items():
        base_event = {"pr_id": 1, "event": "committed", "commit_id": name}
        columns = {
            column: [value] * len(timestamps) for column, value in base_event.items()
        }
        columns["created_at"] = pa.array(timestamps, pa.string())
        pq.write_table(
            pa.table(columns), tmp_path / "pr_timeline.parquet" / f"{name}.parquet"
        )
    filled_df = (
        timeline_fill(spark, str(tmp_path))
        .orderBy("seq")
        .select(F.unix_seconds("filled_at"))
    )
    assert [row[0] for row in filled_df.collect()] == [9, 9, 5, 5]


def test_read_cached_ignores_partial_write_and_reuses_complete_cache(spark, tmp_path):
    with pytest.raises(SPARK_EXCEPTIONS):
        read_cached(spark, str(tmp_path), lambda: create_failing_df(spark))
    cache_miss = read_cached(spark, str(tmp_path), lambda: spark.range(3))
    cache_hit = read_cached(
        spark, str(tmp_path), lambda: pytest.fail("the source was touched")
    )
    assert (cache_miss.origin, cache_hit.origin) == ("source", "cache")
    assert (
        collect_row_counts(cache_miss.rows)
        == collect_row_counts(cache_hit.rows)
        == Counter([(0,), (1,), (2,)])
    )


def test_bundle_is_replaced_atomically(spark, tmp_path):
    bundle_dir = str(tmp_path)
    (tmp_path / "notes.txt").write_text("not ours")
    first_bundle = publish_bundle(
        {"a": spark.range(1), "b": spark.range(1)}, bundle_dir
    )
    with pytest.raises(SPARK_EXCEPTIONS):
        publish_bundle({"a": spark.range(2), "b": create_failing_df(spark)}, bundle_dir)
    assert read_published(spark, bundle_dir, "a").count() == 1
    publish_bundle({"a": spark.range(3), "b": spark.range(3)}, bundle_dir)
    assert read_published(spark, bundle_dir, "a").count() == 3
    assert VersionedFolder(spark, bundle_dir).superseded() == [first_bundle.path]
    assert (tmp_path / "notes.txt").exists()


def test_append_is_idempotent_and_atomic(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), "id long")
    assert table.read().count() == 0
    assert table.append(spark.range(2), 0)
    assert not table.append(spark.range(2), 0)
    with pytest.raises(SPARK_EXCEPTIONS):
        table.append(create_failing_df(spark), 1)
    assert table.append(spark.range(1), 1)
    assert collect_row_counts(table.read()) == {(0,): 2, (1,): 1}


def test_compaction_preserves_data(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stored, "COMPACTION_FAN_IN", 2)
    ddl = "key long, rank long, value long"
    append_table = AppendTable(spark, f"{tmp_path}/appended", ddl)
    latest_table = KeyedTable(spark, f"{tmp_path}/latest", ddl, ["key"])
    ranked_table = KeyedTable(
        spark, f"{tmp_path}/best", ddl, ["key"], precedence=["rank"]
    )
    input_rows = [(i % 3, -i, i) for i in range(7)]
    for row in input_rows:
        for write in (append_table.append, latest_table.upsert, ranked_table.upsert):
            write(create_df(spark, ddl, [row]))
    assert [version[:2] for version in append_table.folder.live()] == [
        (6, 6),
        (4, 5),
        (0, 3),
    ]
    assert collect_row_counts(append_table.read()) == Counter(input_rows)
    assert append_table.rows_of_write(2).collect() == [input_rows[2]]
    assert collect_row_counts(latest_table.read()) == Counter(input_rows[-3:])
    assert collect_row_counts(ranked_table.read()) == Counter(input_rows[:3])
    assert latest_table.read(lambda df: df.where("key = 1")).collect() == [
        input_rows[4]
    ]


def test_version_lookup_avoids_listing_full_history(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(versions, "MARKERS_PER_PAGE", 8)
    folder = VersionedFolder(spark, str(tmp_path))
    listed_dirs = []
    original_child_names = files.child_names
    for first, last in [*((n, n) for n in range(74)), (0, 63), (64, 71)]:
        folder.commit(lambda path: None, first, last)
    # Simulate a writer failing after creating a page directory but before writing its first marker.
    (tmp_path / "_published/10").mkdir()

    def spy_child_names(spark, path):
        listed_dirs.append(path.rpartition("/")[2])
        return original_child_names(spark, path)

    monkeypatch.setattr(files, "child_names", spy_child_names)
    assert folder.next_number() == 74 and listed_dirs == ["_published", "10", "9"]
    assert [version[:2] for version in folder.live()] == [
        (73, 73),
        (72, 72),
        (64, 71),
        (0, 63),
    ]
    assert listed_dirs[3:] == ["_published", "10", "9", "8", "7"]
    assert len(folder.superseded()) == 72


def test_read_documents_tolerates_corrupt_and_missing_files(spark, tmp_path):
    # Synthetic files, deliberately corrupted except for "ok".
    contents = {
        "ok": b'{\n"commits": []}',
        "empty": b"",
        "cut": b'{"c',
        "binary": b'{"a": "\xff"}',
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    expected_files_df = create_df(spark, "name string", [*contents, "absent"])
    statuses_df = read_documents(
        expected_files_df, str(tmp_path), F.col("name")
    ).select("name", "status")
    corrupt_statuses = dict.fromkeys(["empty", "cut", "binary"], "corrupt")
    assert dict(statuses_df.collect()) == {
        "ok": "ok",
        "absent": "missing",
        **corrupt_statuses,
    }


def test_checkpoint_parsing_handles_missing_file_and_duplicate_keys(spark, tmp_path):
    path = tmp_path / "progress.json"
    assert explode_checkpoints(read_checkpoint_files(spark, str(path))).count() == 0
    path.write_text('{"7": null,\n "8": {}, "7": {"commits": [{}]}, "8": null}')
    entries_df = explode_checkpoints(read_checkpoint_files(spark, str(path)))
    assert dict(entries_df.select("pr_id", "n_commits").collect()) == {7: 1, 8: None}


def test_intermediate_data_uses_session_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or get_checkpoint_dir(
        spark
    )
    assert materialize(spark.range(3)).count() == 3
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()
    assert (
        checkpoint_dir
        in new_scratch_path(spark, "trial")
        != new_scratch_path(spark, "trial")
    )


def test_cluster_requires_shared_checkpoint_dir():
    stub_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_checkpoint_dir(SimpleNamespace(sparkContext=stub_context, conf={}))
