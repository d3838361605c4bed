"""End-to-end quarterly refresh, from landed feeds, filings and prices to published picks."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterdeck.models.ensemble import TreeEnsemble
from quarterdeck.operators.features import ALL_FEATURES
from quarterdeck.operators.labelling import label_by_lexicon
from quarterdeck.operators.lexicon import Lexicon
from quarterdeck.operators.portfolio import TOP_K
from quarterdeck.operators.prices import QUARTER_KEY
from quarterdeck.operators.requests import SearchPlan
from quarterdeck.operators.scoring import ScoringQuarter, select_picks
from quarterdeck.plans.collection import collect_new
from quarterdeck.plans.panel import build_news_counts, build_panel
from quarterdeck.plans.publishing import explained
from quarterdeck.runtime import materialize
from quarterdeck.sources.files import exists, write_text
from quarterdeck.sources.headline_store import HeadlineStore
from quarterdeck.sources.loaders import load_headlines
from quarterdeck.sources.published import Publication, RunSettings
from quarterdeck.sources.tables import (
    open_input,
    read_table,
    repartition_payloads,
    write_table,
)

STAGES = (
    "new_stories",
    "labelled_headlines",
    "news_counts",
    "panel",
    "scores",
    "picks",
)


@dataclass(frozen=True)
class QuarterlyRefresh:
    """Resumable pipeline that turns the raw inputs into published picks using saved trees.

    The stages ingest, label and aggregate headlines, build the panel, score it and publish picks.
    Each stage checkpoints its output in ``folder``. Rerunning with the same folder resumes after
    the last completed stage, so use a new folder for each new refresh.
    """

    data_dir: str
    plan: SearchPlan
    store: HeadlineStore
    folder: str
    top_k: int = TOP_K
    min_prob: float = 0.0

    def run(self, through: str = STAGES[-1]) -> DataFrame:
        """Run any incomplete stages up to and including ``through``, and return its output."""
        stage_fns = (
            self._collect,
            self._label,
            self._count,
            self._build,
            self._score,
            self._publish,
        )
        for stage, stage_fn in zip(STAGES[: STAGES.index(through) + 1], stage_fns):
            marker_path = f"{self.folder}/{stage}/_FINISHED"
            if not exists(self.store.spark, marker_path):
                write_table(stage_fn(), f"{self.folder}/{stage}", "overwrite")
                write_text(self.store.spark, marker_path, "")
        return self._output(through)

    def _input(self, name: str) -> DataFrame:
        return read_table(self.store.spark, self.data_dir, name)

    def _output(self, stage: str) -> DataFrame:
        return self.store.spark.read.parquet(f"{self.folder}/{stage}")

    def _collect(self) -> DataFrame:
        payloads = repartition_payloads(self._input("feed_payloads"))
        return collect_new(self._input("listings"), payloads, self.plan, self.store)

    def _label(self) -> DataFrame:
        raw_headlines = open_input(
            self.store.spark, self.store.headlines_path, "headline_id"
        )
        return label_by_lexicon(
            load_headlines(raw_headlines), Lexicon(self._input("lexicon"))
        )

    def _count(self) -> DataFrame:
        return build_news_counts(self._output("labelled_headlines"))

    def _build(self) -> DataFrame:
        facts = self._input("filing_facts")
        prices = self._input("price_bars")
        return build_panel(facts, prices, self._output("news_counts"))

    @cached_property
    def _model(self) -> TreeEnsemble:
        return TreeEnsemble(self._input("saved_trees"), ALL_FEATURES)

    def _score(self) -> DataFrame:
        return self._model.score(ScoringQuarter.of(self._output("panel")).matrix())

    def _publish(self) -> DataFrame:
        scores = self._output("scores")
        picks = materialize(select_picks(scores, self.top_k, self.min_prob))
        (quarter,) = scores.selectExpr("max(quarter)").first()
        settings = RunSettings(
            "saved trees", {}, "word list", self.top_k, self.min_prob
        )
        publisher = Publication(self.store.spark, self.folder)
        publisher.write_picks(explained(picks, self._model), quarter, settings)
        news = self._output("news_counts").filter(F.col("quarter") == quarter)
        picks_with_news = picks.join(news, list(QUARTER_KEY), "left")
        return picks_with_news.select(
            "side", "pick_rank", *QUARTER_KEY, "prob", "NewsCount"
        )
