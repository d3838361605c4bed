"""Read and write the results that a scoring run publishes for the dashboard."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import asdict, dataclass, field
from datetime import UTC, date, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterdeck.functions.text import canonical_ticker
from quarterdeck.sources.csv_files import read_csv, write_csv
from quarterdeck.sources.files import has_data, write_text
from quarterdeck.sources.tables import write_table

_PICKS_TYPE = (
    "array<struct<ticker: string, prob: double, "
    "contrib: array<struct<metric: string, percent: double>>>>"
)
PICKS_SCHEMA = (
    "quarter date, generated_at string, model struct<name: string, params: map<string, string>>, "
    f"top_k int, min_prob double, longs {_PICKS_TYPE}, shorts {_PICKS_TYPE}, notes string"
)
RUN_SCHEMA = (
    "quarter date, generated_at string, train_auc double, n_train bigint, n_score bigint, "
    "feature_count int, has_attributions boolean, sentiment_source string"
)
_NOTES = "Each percent is a metric family's share of the absolute Shapley values of the score."


def _utc_now_iso() -> str:
    return datetime.now(UTC).isoformat(timespec="seconds")


@dataclass(frozen=True)
class RunSettings:
    """Configuration for a scoring run."""

    model_name: str
    model_params: Mapping[str, Any] = field(default_factory=dict)
    sentiment_source: str | None = None
    top_k: int = 20
    min_prob: float = 0.0
    generated_at: str = field(default_factory=_utc_now_iso)


@dataclass(frozen=True)
class RunRecord:
    """Input statistics and training metrics for a scoring run."""

    quarter: date | None
    generated_at: str
    train_auc: float | None
    n_train: int
    n_score: int
    feature_count: int
    has_attributions: bool
    sentiment_source: str | None


@dataclass(frozen=True)
class Publication:
    """Reads and writes a directory of published results. Each write overwrites its own output."""

    spark: SparkSession
    folder: str

    def write_picks(
        self, picks: DataFrame, quarter: date | None, settings: RunSettings
    ) -> None:
        """Write up to ``top_k`` picks per side, with attributions, as one nested JSON document."""
        top_picks = picks.orderBy("pick_rank").limit(2 * settings.top_k)
        rows = top_picks.select("side", F.struct("ticker", "prob", "contrib")).collect()
        document = {
            "quarter": quarter,
            "generated_at": settings.generated_at,
            "model": {
                "name": settings.model_name,
                "params": dict(settings.model_params),
            },
            "top_k": settings.top_k,
            "min_prob": settings.min_prob,
            "longs": [
                pick.asDict(recursive=True) for side, pick in rows if side == "long"
            ],
            "shorts": [
                pick.asDict(recursive=True) for side, pick in rows if side == "short"
            ],
            "notes": _NOTES,
        }
        self._write_json("picks.json", document)

    def has_picks(self) -> bool:
        """Return whether ``picks.json`` exists."""
        return has_data(self.spark, f"{self.folder}/picks.json")

    def read_picks(self) -> DataFrame:
        """Return one row per published pick, including ``contrib`` and the canonical ticker."""
        if not self.has_picks():
            raise FileNotFoundError(f"{self.folder} holds no picks.json")
        document_df = self.spark.read.json(
            f"{self.folder}/picks.json", PICKS_SCHEMA, multiLine=True
        )
        unpivot_expr = "stack(2, 'long', longs, 'short', shorts) AS (side, picks)"
        picks_by_side = document_df.selectExpr("quarter", unpivot_expr)
        return picks_by_side.selectExpr("*", "posexplode(picks) AS (i, pick)").select(
            "side",
            F.expr("i + 1 AS pick_rank"),
            "quarter",
            "pick.ticker",
            canonical_ticker("pick.ticker").alias("canonical_ticker"),
            "pick.prob",
            "pick.contrib",
        )

    def write_record(self, record: RunRecord) -> None:
        """Write the run record as a flat JSON document."""
        self._write_json("run.json", asdict(record))

    def read_record(self) -> DataFrame:
        """Read the run record as a single-row DataFrame."""
        return self.spark.read.json(
            f"{self.folder}/run.json", RUN_SCHEMA, multiLine=True
        )

    def write_predictions(self, predictions: DataFrame) -> None:
        """Write every scored stock with its current and prior metrics as CSV."""
        write_csv(predictions, f"{self.folder}/predictions", "overwrite")

    def has_predictions(self) -> bool:
        """Return whether predictions were published alongside the picks."""
        return has_data(self.spark, f"{self.folder}/predictions")

    def read_predictions(self) -> DataFrame:
        """Read the published predictions as strings, with the columns they were written with."""
        return read_csv(self.spark, f"{self.folder}/predictions")

    def write_importances(self, importances: DataFrame) -> None:
        """Write the ranked feature importances as CSV."""
        ranked_df = importances.select("feature", "importance")
        write_csv(ranked_df, f"{self.folder}/importances", "overwrite")

    def write_trees(self, trees: DataFrame) -> DataFrame:
        """Write the model's trees as Parquet and return the stored table."""
        return write_table(trees, f"{self.folder}/trees", "overwrite")

    def _write_json(self, file_name: str, document: Mapping[str, Any]) -> None:
        text = json.dumps(document, indent=2, default=date.isoformat)
        write_text(self.spark, f"{self.folder}/{file_name}", text)
