"""Warehouse build orchestration: publish and validate models in dependency order."""

import logging
from collections.abc import Iterable
from dataclasses import dataclass, replace
from datetime import date

from tallyfall.operators.checks import Check
from tallyfall.plans.catalog import (
    BUILD_STAGES,
    MODELS,
    STAGING,
    ModelSpec,
    with_ancestors,
)
from tallyfall.plans.models import Models
from tallyfall.plans.quality import CheckResult, QualityReport, check_model
from tallyfall.plans.warehouse import Warehouse
from tallyfall.session import run_in_parallel
from tallyfall.sources.raw import Sources
from tallyfall.sources.schemas import SOURCE_NAMES

UNCHECKED = "published"
PASSED = "passed"
FAILED = "failed"
SKIPPED = "skipped"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ModelOutcome:
    """The build result for one model. A skipped model was neither published nor checked."""

    spec: ModelSpec
    status: str
    written_in_run: int | None = None
    column_count: int | None = None
    checks: tuple[CheckResult, ...] = ()
    blocking: tuple[CheckResult, ...] = ()

    @property
    def row_count(self) -> int | None:
        """The row count reported by the model's checks, or None if no checks ran."""
        return self.checks[0].row_count if self.checks else None


@dataclass(frozen=True)
class BuildReport:
    """The outcomes of all models in a build run."""

    run: int
    outcomes: dict[str, ModelOutcome]

    @property
    def quality(self) -> QualityReport:
        """The combined check results for all models."""
        return QualityReport(
            tuple(
                result
                for outcome in self.outcomes.values()
                for result in outcome.checks
            )
        )

    @property
    def blocking(self) -> list[CheckResult]:
        """The check results that caused the build to fail."""
        return [
            result for outcome in self.outcomes.values() for result in outcome.blocking
        ]

    @property
    def succeeded(self) -> bool:
        """Whether the build had no blocking check failures."""
        return not self.blocking


def build(
    sources: Sources,
    warehouse: Warehouse,
    as_of: date,
    *,
    targets: Iterable[str] = MODELS,
    check_kinds: tuple[type[Check], ...] = (Check,),
    max_failure_pct: float | None = None,
    resume: bool = False,
) -> BuildReport:
    """Build ``targets`` and their upstream models, run the checks matching ``check_kinds`` and store the results.

    If ``max_failure_pct`` is set, a model fails when any check fails for more than that percentage of its rows.
    The model is still published for inspection, but downstream models are skipped and keep their existing tables.
    Otherwise, check failures are only recorded.

    If ``resume`` is set, tables that an earlier run completed from the same inputs and ``as_of`` are reused, along
    with their check results. Do not use ``resume`` after changing the model definitions.
    """
    models = Models(sources, as_of, store_shared=True)
    inputs = {"sources": sources.fingerprint(), "as_of": as_of.isoformat()}
    run_id = warehouse.start_run(
        **inputs, source_queries={name: sources.as_sql(name) for name in SOURCE_NAMES}
    )
    selected_models = with_ancestors(targets)
    has_quality_gate = max_failure_pct is not None
    outcomes: dict[str, ModelOutcome] = {}

    def find_reusable_run(name: str) -> int | None:
        """Return the ID of the earlier run whose table can be reused, if any."""
        metadata = (
            warehouse.table(name).notes()
            if resume and MODELS[name].layer != STAGING
            else {}
        )
        return metadata["run"] if inputs.items() <= metadata.items() else None

    def publish_model(spec: ModelSpec) -> ModelOutcome:
        if any(outcomes[parent].status in (FAILED, SKIPPED) for parent in spec.parents):
            return ModelOutcome(spec, SKIPPED)
        if written_in_run := find_reusable_run(spec.name):
            df = warehouse.read(spec.name)
            warehouse.register([spec.name])
        else:
            written_in_run = run_id
            df = warehouse.publish(
                spec.name, models.get(spec.name), **inputs, run=run_id
            )
        models.pin(spec.name, df)
        children = (
            name for name in selected_models if spec.name in MODELS[name].parents
        )
        if spec.is_costly and not all(map(find_reusable_run, children)):
            models.settle(spec.name)
        return ModelOutcome(spec, UNCHECKED, written_in_run, len(df.columns))

    def validate_model(outcome: ModelOutcome) -> ModelOutcome:
        results = _run_and_record_checks(
            warehouse, models, outcome.spec, check_kinds, inputs, resume
        )
        blocking = tuple(
            result
            for result in results
            if has_quality_gate and result.exceeds(max_failure_pct)
        )
        return replace(
            outcome,
            status=FAILED if blocking else PASSED,
            checks=results,
            blocking=blocking,
        )

    def record_outcomes(new_outcomes: list[ModelOutcome]) -> None:
        for outcome in new_outcomes:
            log.info("%s: %s", outcome.spec.name, outcome.status)
            outcomes[outcome.spec.name] = outcome

    for stage in BUILD_STAGES:
        record_outcomes(
            run_in_parallel(
                warehouse.spark,
                publish_model,
                [spec for spec in stage if spec.name in selected_models],
            )
        )
        # Without a quality gate, checks cannot block the next stage, so defer them and run them together at the end.
        if has_quality_gate or stage is BUILD_STAGES[-1]:
            record_outcomes(
                run_in_parallel(
                    warehouse.spark,
                    validate_model,
                    [o for o in outcomes.values() if o.status == UNCHECKED],
                )
            )

    report = BuildReport(run_id, outcomes)
    warehouse.check_results().replace(
        report.quality.to_frame(warehouse.spark).coalesce(1), run=run_id
    )
    for result in report.blocking:
        log.warning("Run %d is blocked by %s", run_id, result)
    return report


def _run_and_record_checks(
    warehouse: Warehouse,
    models: Models,
    spec: ModelSpec,
    check_kinds: tuple[type[Check], ...],
    inputs: dict[str, str],
    reuse_results: bool,
) -> tuple[CheckResult, ...]:
    """Run and record a model's checks. With ``reuse_results``, return stored results if data and checks match."""
    checks = [check for check in spec.checks if isinstance(check, check_kinds)]
    cache_key = {
        **inputs,
        "version": warehouse.table(spec.name).version(),
        "checks": [check.label for check in checks],
    }
    journal = warehouse.check_record(spec.name)
    last_entry_id, last_entry = journal.last()
    if reuse_results and last_entry.get("subject") == cache_key:
        return tuple(
            CheckResult(spec.name, check, *counts)
            for check, counts in zip(checks, last_entry["counts"], strict=True)
        )
    if checks:
        models.settle(spec.name)
    results = check_model(models, spec, check_kinds)
    journal.add(
        last_entry_id + 1,
        {
            "subject": cache_key,
            "counts": [(result.failures, result.row_count) for result in results],
        },
    )
    return results
