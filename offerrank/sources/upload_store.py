"""Storage for ingested uploads: accepted rows, quarantined rows and a ledger of processed files."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from offerrank.operators.joins import SizedTable
from offerrank.operators.uploads import (
    get_accepted_lines,
    summarize_files,
    parse_lines,
    get_quarantined_lines,
)
from offerrank.schema import CUSTOMER_TYPES, to_ddl
from offerrank.session import create_local_dataframe, run_concurrently
from offerrank.sources.files import count_sequential_paths, write_text
from offerrank.sources.scratch import materialize, write_parquet

_UPLOAD_DDL = "upload_id bigint, uploaded_at timestamp_ltz"
_SCHEMAS = {
    "accepted": f"{_UPLOAD_DDL}, line_no bigint, {to_ddl(CUSTOMER_TYPES)}",
    "quarantine": f"{_UPLOAD_DDL}, file_name string, line_no bigint, status string, reason string, line string",
    "ledger": f"{_UPLOAD_DDL}, file_name string, refused boolean, accepted_lines bigint, rejected_lines bigint",
}


@dataclass(frozen=True)
class UploadStore:
    """Three Parquet tables under ``path``, each with one ``batch=N`` partition per ingested batch.

    A batch becomes visible once its commit marker is written to the ledger, which happens last. An interrupted batch
    is rewritten under the same ID, and uploads already in the ledger are skipped, so each line is stored exactly once.
    Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str

    def accepted(self) -> DataFrame:
        return self._read("accepted")

    def quarantine(self) -> DataFrame:
        return self._read("quarantine")

    def ledger(self) -> DataFrame:
        return self._read("ledger")

    def ingest(self, uploads_df: DataFrame) -> None:
        """Parse and store the uploads that are not yet in the ledger."""
        batch_id = count_sequential_paths(self.spark, self._marker)
        if batch_id:
            ingested_df = (
                self.ledger()
                .select("upload_id")
                .join(uploads_df.select("upload_id").distinct(), "upload_id")
            )
            uploads_df = SizedTable.of(ingested_df).join_to(
                uploads_df, "upload_id", "left_anti"
            )
            if uploads_df.isEmpty():
                return
        parsed_df = materialize(parse_lines(uploads_df))
        run_concurrently(
            self.spark,
            lambda: write_parquet(
                get_accepted_lines(parsed_df), f"{self.path}/accepted/batch={batch_id}"
            ),
            lambda: write_parquet(
                get_quarantined_lines(parsed_df),
                f"{self.path}/quarantine/batch={batch_id}",
            ),
            lambda: write_parquet(
                summarize_files(parsed_df), f"{self.path}/ledger/batch={batch_id}"
            ),
        )
        write_text(self.spark, self._marker(batch_id), "")

    def _marker(self, batch_id: int) -> str:
        return f"{self.path}/ledger/batch={batch_id}/_COMMITTED"

    def _read(self, table_name: str) -> DataFrame:
        num_batches = count_sequential_paths(self.spark, self._marker)
        if num_batches == 0:
            return create_local_dataframe(self.spark, [], _SCHEMAS[table_name])
        df = self.spark.read.schema(f"{_SCHEMAS[table_name]}, batch bigint").parquet(
            f"{self.path}/{table_name}"
        )
        return df.filter(f"batch < {num_batches}").drop("batch")
