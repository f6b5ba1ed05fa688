"""The whole workflow in four stages, each of which reads and writes at paths that the caller names.

    statements, labels -> datasets -> feature tables -> tuned models, report -> vote, report

A stage reads only input tables and what earlier stages wrote, so it can also run alone, later and in
another session. It raises FileNotFoundError with the path when an input is missing.

Every artefact holds a small file that says which files and settings it was made from. It is written
last. An artefact is used again while these stay the same; after any change, or after a run that
stopped half-way, it is made anew and replaces the old one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from dataclasses import asdict, dataclass, fields

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, functions as F

from panelml.models.families import DEFAULT_SEED, VOTING_FAMILIES, chosen_params, grid_rows, score
from panelml.models.tuning import Tuned, cross_validate, tune_side_by_side
from panelml.operators import evaluation as ev
from panelml.operators import features as fx
from panelml.operators import sampling
from panelml.operators.rollup import customer_rollup
from panelml.operators.statements import attach_labels
from panelml.plans import training as TR
from panelml.session import files_version, new_run_path, path_exists, read_text_file, write_text_file
from panelml.sources import tables as T
from panelml.spec import PanelSpec, spec_from_roles

MADE_FROM = "_made_from"


@dataclass(frozen=True)
class InputPaths:
    """Parquet tables that the stages start from."""

    statements: str
    labels: str
    roles: str
    grid: str


@dataclass(frozen=True)
class ArtefactPaths:
    """Where the stages write. ``models`` maps each family to its path."""

    train: str
    test: str
    small_train: str
    small_test: str
    train_features: str
    test_features: str
    feature_model: str
    models: dict[str, str]
    model_report: str
    ensemble_report: str

    @classmethod
    def below(cls, folder: str, families=VOTING_FAMILIES) -> "ArtefactPaths":
        """All artefacts in one folder, under their own names."""
        names = [f.name for f in fields(cls) if f.name != "models"]
        return cls(models={f: f"{folder}/{f}_model" for f in families}, **{n: f"{folder}/{n}" for n in names})

    def named(self) -> dict[str, str]:
        """Artefact name to path, in the order in which they are written."""
        out = {}
        for name, path in asdict(self).items():
            out |= {f"{f}_model": p for f, p in path.items()} if name == "models" else {name: path}
        return out


def _require(spark: SparkSession, *paths: str) -> None:
    for path in paths:
        if not path_exists(spark, path):
            raise FileNotFoundError(f"missing input: {path}")


def _version(spark: SparkSession, paths: tuple[str, ...], *settings) -> str:
    text = "\n".join([files_version(spark, list(paths)), *map(str, settings)])
    return hashlib.sha256(text.encode()).hexdigest()


def is_current(spark: SparkSession, path: str, version: str) -> bool:
    mark = f"{path}/{MADE_FROM}"
    return path_exists(spark, mark) and read_text_file(spark, mark).strip() == version


def make(spark: SparkSession, version: str, writers: dict[str, Callable[[str], None]]) -> None:
    """Runs the writers of all paths that weren't made from ``version``. Writers replace what is there."""
    for path, write in writers.items():
        if not is_current(spark, path, version):
            write(path)
            write_text_file(spark, f"{path}/{MADE_FROM}", version)


def _spec(spark: SparkSession, roles: str) -> PanelSpec:
    return spec_from_roles(T.read_parquet(spark, roles), T.STATEMENTS, T.LABELS)


def split_statements(spark: SparkSession, inputs: InputPaths, out: ArtefactPaths, fraction: float = 0.01,
                     seed: int = DEFAULT_SEED) -> None:
    """Labelled statements, split by customer: full tables, and a small sample as one CSV file each."""
    _require(spark, inputs.statements, inputs.labels, inputs.roles)
    version = _version(spark, (inputs.statements, inputs.labels, inputs.roles), "split", fraction, seed)
    if all(is_current(spark, p, version) for p in (out.train, out.test, out.small_train, out.small_test)):
        return
    spec = _spec(spark, inputs.roles)
    statements = T.read_parquet(spark, inputs.statements).select(*spec.statement_columns)
    staged = new_run_path(spark, "assigned-statements")
    T.write_parquet(sampling.dataset_assignment(attach_labels(statements, T.read_parquet(spark, inputs.labels), spec),
                                                spec, fraction=fraction, seed=seed), staged)
    assigned = spark.read.parquet(staged)
    side = lambda column, name: assigned.where(F.col(column) == name).select(*spec.statement_columns, spec.label)
    make(spark, version, {
        out.train: lambda path: T.write_parquet(side("split", "train"), path),
        out.test: lambda path: T.write_parquet(side("split", "test"), path),
        out.small_train: lambda path: T.write_csv(side("small", "train"), path),
        out.small_test: lambda path: T.write_csv(side("small", "test"), path)})


def build_feature_tables(spark: SparkSession, roles: str, out: ArtefactPaths) -> None:
    """Feature vectors of the customers in ``out.train`` and ``out.test``, fitted on train alone."""
    _require(spark, out.train, out.test, roles)
    version = _version(spark, (out.train, out.test, roles), "features", TR.CACHE_FORMAT)
    if all(is_current(spark, p, version) for p in (out.feature_model, out.train_features, out.test_features)):
        return
    spec = _spec(spark, roles)
    rolls = {}
    for path in (out.train, out.test):
        rows = T.read_parquet(spark, path)
        rolls[path] = new_run_path(spark, "rollup")
        T.write_parquet(customer_rollup(rows, rows.select(spec.entity, spec.label), spec), rolls[path])
    fit = lambda path: fx.fit_features(spark.read.parquet(rolls[out.train]), spec).write().overwrite().save(path)
    make(spark, version, {out.feature_model: fit})
    model = PipelineModel.load(out.feature_model)
    apply = lambda source: lambda path: T.write_parquet(
        fx.apply_features(model, spark.read.parquet(rolls[source]), spec, (spec.entity, spec.label)), path)
    make(spark, version, {out.train_features: apply(out.train), out.test_features: apply(out.test)})


def train_models(spark: SparkSession, roles: str, grid: str, out: ArtefactPaths, k: int = 2, seed: int = DEFAULT_SEED) -> None:
    """Tunes each family by k-fold cross-validation on the train features and reports its quality on test."""
    _require(spark, out.train_features, out.test_features, roles, grid)
    spec, params = _spec(spark, roles), T.read_parquet(spark, grid)
    version = _version(spark, (out.train_features, grid), "models", k, seed)
    train, test = T.read_parquet(spark, out.train_features), T.read_parquet(spark, out.test_features)

    width = fx.feature_width(spec)

    def write(family: str, path: str) -> None:
        best = cross_validate(train, family, params, k, seed, width, spec.entity, spec.label)[0]
        PipelineModel(stages=[best]).write().overwrite().save(path)

    tune = lambda family: make(spark, version, {out.models[family]: lambda path: write(family, path)})
    tune_side_by_side(spark, train, width, tune, out.models)

    def report(path: str) -> None:
        tuned = []
        for family, saved in out.models.items():
            model = PipelineModel.load(saved).stages[0]
            tuned.append(Tuned(family, model, chosen_params(model, [n for n, _ in grid_rows(params, family)]), True))
        lines = TR.report_text_lines(TR.metrics_of(spark, tuned, test, spec), list(out.models))
        T.write_report(lines, path, mode="overwrite")

    make(spark, _version(spark, (*out.models.values(), out.test_features), "report"), {out.model_report: report})


def report_vote(spark: SparkSession, roles: str, out: ArtefactPaths) -> None:
    """Lets the saved models vote on each test customer and reports the vote's quality."""
    _require(spark, out.test_features, roles, *out.models.values())
    spec, test = _spec(spark, roles), T.read_parquet(spark, out.test_features)

    def report(path: str) -> None:
        scored = None
        for family, saved in out.models.items():
            own = score(PipelineModel.load(saved).stages[0], test, family, spec.entity, spec.label)
            scored = own if scored is None else scored.unionByName(own)
        votes = TR.votes_of(scored, spec.entity, list(out.models), spec.label)
        T.write_report(TR.vote_report(ev.evaluate_votes(votes, spec.label)), path, mode="overwrite")

    make(spark, _version(spark, (*out.models.values(), out.test_features), "vote"), {out.ensemble_report: report})


def artefact_rows(spark: SparkSession, out: ArtefactPaths) -> DataFrame:
    """(artefact, path, rows): statements, customers or report lines; null for models."""
    rows = []
    for name, path in out.named().items():
        if name.endswith("_model"):
            n = None
        elif name.endswith("_report"):
            n = spark.read.text(path).where("trim(value) <> ''").count()
        elif name.startswith("small"):
            # A schema of its own, as a small sample may be empty.
            n = T.read_csv(spark, path, spark.read.parquet(out.train).schema).count()
        else:
            n = spark.read.parquet(path).count()
        rows.append((name, path, n))
    return spark.createDataFrame(rows, "artefact string, path string, rows long")


def run_stages(spark: SparkSession, inputs: InputPaths, out: ArtefactPaths, fraction: float = 0.01, k: int = 2,
               seed: int = DEFAULT_SEED) -> DataFrame:
    """All four stages, one after the other; returns :func:`artefact_rows`."""
    _require(spark, *asdict(inputs).values())
    split_statements(spark, inputs, out, fraction, seed)
    build_feature_tables(spark, inputs.roles, out)
    train_models(spark, inputs.roles, inputs.grid, out, k, seed)
    report_vote(spark, inputs.roles, out)
    return artefact_rows(spark, out)


def run_all_stages(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """From the raw tables in ``data_dir`` to the ensemble's report, with all artefacts below ``out_dir``."""
    inputs = InputPaths(*[T.table_path(data_dir, name) for name in (T.STATEMENTS, T.LABELS, T.ROLES, T.GRID)])
    folder = out_dir or TR.work_path(spark, "stages", TR.cache_key(data_dir.rstrip("/")))
    return run_stages(spark, inputs, ArtefactPaths.below(folder))
