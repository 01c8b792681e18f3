"""Streaming job for refactoring detector output."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reviewlens.operators.detections import filter_whole_pr_runs, with_document
from reviewlens.operators.skew import KeyFilter
from reviewlens.sources.scratch import materialize
from reviewlens.sources.stored import AppendTable, KeyedTable
from reviewlens.streaming.job import StreamJob


class DetectorResults(StreamJob):
    """Tracks the latest parseable whole-PR run per PR and quarantines malformed runs."""

    @property
    def _results(self) -> KeyedTable:
        return KeyedTable(
            self.spark,
            f"{self.folder}/results",
            "pr_id long, n_runs long, n_unreadable long, run_id long, finished_at timestamp, "
            "n_refactorings long",
            ["pr_id"],
            sorted_by="pr_id",
        )

    @property
    def _quarantine(self) -> AppendTable:
        return AppendTable(
            self.spark,
            f"{self.folder}/quarantine",
            "run_id long, pr_id long, finished_at timestamp, content string",
        )

    def start(self, runs: DataFrame) -> StreamingQuery:
        """Start the query on a stream of ``detector_runs`` rows."""
        parsed = with_document(filter_whole_pr_runs(runs)).selectExpr(
            "run_id",
            "pr_id",
            "finished_at",
            "n_refactorings",
            "document IS NULL AS is_unreadable",
            "if(document IS NULL, content, NULL) AS content",
        )
        return self._start(parsed.writeStream.foreachBatch(self._take_in))

    def result(self) -> DataFrame:
        return self._results.read()

    def quarantined(self) -> DataFrame:
        """Return one row per malformed run, with its raw content."""
        return self._quarantine.read()

    def _take_in(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df)
        malformed = batch_df.where("is_unreadable").drop(
            "is_unreadable", "n_refactorings"
        )
        self._quarantine.append(malformed, batch_id)

        run_struct = "struct(finished_at, run_id, n_refactorings)"
        incoming = batch_df.selectExpr(
            "pr_id",
            "1L AS n_runs",
            "bigint(is_unreadable) AS n_unreadable",
            f"if(is_unreadable, NULL, {run_struct}) AS run",
        )
        existing = self._results.read(
            KeyFilter(batch_df.select("pr_id")).seek
        ).selectExpr("pr_id", "n_runs", "n_unreadable", f"{run_struct} AS run")
        merged = (
            existing.union(incoming)
            .groupBy("pr_id")
            .agg(
                F.sum("n_runs").alias("n_runs"),
                F.sum("n_unreadable").alias("n_unreadable"),
                F.max("run").alias("run"),
            )
        )
        self._results.upsert(
            merged.select("pr_id", "n_runs", "n_unreadable", "run.*"), batch_id
        )
