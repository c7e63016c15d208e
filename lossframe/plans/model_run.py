"""Resumable execution of the modeling stages in a single output directory."""

from __future__ import annotations

import hashlib
import json
import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lossframe import runtime
from lossframe.functions.keyed import DEFAULT_SEED
from lossframe.models.boosting import BoostingSettings
from lossframe.operators.sampling import PORTFOLIO_SIZE, TEST_SIZE
from lossframe.operators.simulation import TRIALS
from lossframe.plans import stages
from lossframe.sources import artifacts, files
from lossframe.sources.tables import resolve_claims_path, read_csv_claims, read_table
from lossframe.sources.versions import Version, VersionStore

_log = logging.getLogger(__name__)


class ModelRun:
    """Run the prepare, baseline, boosted and risk stages, each reading the latest output of the previous stage.

    A stage is skipped if its latest output was built from the same input and settings, unless ``refresh`` is set.
    Calling all four therefore resumes from the first incomplete or stale stage. The claims input is considered changed
    when any of its files has been added, removed or rewritten.
    """

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        self.spark = spark
        self.output_dir = output_dir or runtime.new_temp_path(spark, "model-run")

    def prepare(
        self,
        data_dir: str,
        test_size: float | None = None,
        seed: int | None = None,
        refresh: bool = False,
    ) -> Version:
        """Prepare the claims in ``data_dir``, reusing the previous run's split settings unless overridden."""
        read_claims = partial(read_table, self.spark, data_dir, "claims")
        return self._prepare(
            resolve_claims_path(self.spark, data_dir),
            read_claims,
            test_size,
            seed,
            refresh,
        )

    def prepare_csv(
        self, path: str, test_size: float | None = None, seed: int | None = None
    ) -> Version:
        """Prepare claims from a CSV file or directory, like :meth:`prepare` with ``refresh=True``."""
        return self._prepare(
            path,
            partial(read_csv_claims, self.spark, path),
            test_size,
            seed,
            refresh=True,
        )

    def baseline(self, refresh: bool = False) -> Version:
        prepared = self._finished("prepare")

        def build(version_dir: str) -> None:
            stages.fit_baseline(self.spark, prepared.path, version_dir)

        return self._run("baseline", prepared.token, build, refresh)

    def boosted(
        self, settings: BoostingSettings = BoostingSettings(), refresh: bool = False
    ) -> Version:
        """Fit the boosted model, updating the baseline first because both must be trained on the same claims."""
        prepared = self._finished("prepare")
        baseline = self.baseline()

        def build(version_dir: str) -> None:
            stages.fit_candidate(
                self.spark, prepared.path, baseline.path, version_dir, settings
            )

        return self._run("boosted", (baseline.token, settings), build, refresh)

    def risk(
        self,
        size: int = PORTFOLIO_SIZE,
        trials: int = TRIALS,
        seed: int = DEFAULT_SEED,
        refresh: bool = False,
    ) -> Version:
        def build(version_dir: str) -> None:
            test_df = self.table("boosted", "predictions").filter("split = 'test'")
            stages.assess_portfolio(
                test_df.select("id", "loss", "pred_log", "estimate"),
                version_dir,
                size,
                trials,
                seed,
            )

        return self._run(
            "risk",
            (self._finished("boosted").token, size, trials, seed),
            build,
            refresh,
        )

    def saved(self, stage: str) -> Version | None:
        return self._versions(stage).latest()

    def table(self, stage: str, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self._finished(stage).path}/{name}")

    def report(self, stage: str) -> DataFrame:
        return artifacts.read_report(
            self.spark, f"{self._finished(stage).path}/report.json"
        )

    def splits(self, split: str | None = None) -> DataFrame:
        """Return the prepared claims with columns id, split, loss, log_loss, cats and conts."""
        return artifacts.read_splits(
            self.spark, f"{self._finished('prepare').path}/splits", split
        )

    def _prepare(
        self,
        path: str,
        read_claims: Callable[[], DataFrame],
        test_size: float | None,
        seed: int | None,
        refresh: bool,
    ) -> Version:
        split_config = {"test_size": TEST_SIZE, "seed": DEFAULT_SEED}
        if latest := self.saved("prepare"):
            split_config = json.loads(
                files.read_text(self.spark, f"{latest.path}/split.json")
            )
        split_config |= {
            name: value
            for name, value in (("test_size", test_size), ("seed", seed))
            if value is not None
        }

        def build(version_dir: str) -> None:
            stages.prepare(read_claims(), version_dir, **split_config)
            files.write_text(
                self.spark, f"{version_dir}/split.json", json.dumps(split_config)
            )

        return self._run(
            "prepare",
            (files.fingerprint(self.spark, path), split_config),
            build,
            refresh,
        )

    def _run(
        self, stage: str, cache_key: object, build: Callable[[str], None], refresh: bool
    ) -> Version:
        label = hashlib.sha256(repr(cache_key).encode()).hexdigest()[:12]
        latest = self.saved(stage)
        if latest and latest.label == label and not refresh:
            _log.info("Keeping the finished stage %s in %s", stage, latest.path)
            return latest
        _log.info("Running the stage %s", stage)
        with self._versions(stage).publish(label) as version_dir:
            build(version_dir)
        return self._finished(stage)

    def _finished(self, stage: str) -> Version:
        latest = self.saved(stage)
        if latest is None:
            raise FileNotFoundError(
                f"The stage {stage!r} has no finished output in {self.output_dir}; run it first."
            )
        return latest

    def _versions(self, stage: str) -> VersionStore:
        return VersionStore(self.spark, f"{self.output_dir}/{stage}")
