"""Extract each model's schema, settings and checkpoint from the files in its working directory.

The input has one row per file version. Only the latest version of each path is used.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, regexp_extract, split

from cardsieve.defaults import EVALUATION_EXPERIMENT, N_CLASSES, UPLOAD_LABEL
from cardsieve.functions.json_text import parse_json_object, cast_field_sql
from cardsieve.functions.sql_text import array_literal, literal
from cardsieve.operators.uploads import with_header
from cardsieve.schemas import STUDY_JSON_SCHEMA

TRAINING_TABLE = "data/train.csv"
# The tables that a model is evaluated on, in order of preference.
EVALUATION_TABLES = ("data/test.csv", "data/val.csv", TRAINING_TABLE)
SIDECAR = "models/model_info.json"
STUDY = "study/study_results.json"

# The keys that sidecar files have used for each setting, in order of preference.
ALIASES = {
    "hidden_size": ("hidden_size", "hidden_dim", "hsz"),
    "num_layers": ("num_layers", "n_layers", "layers"),
    "dropout": ("dropout", "dropout_rate", "p_drop"),
    "num_classes": ("num_classes", "n_classes"),
    "experiment_name": ("experiment_name", "exp_name"),
    "tracking_run_id": ("tracking_run_id", "run_id"),
}
_NUMBER_TYPES = {
    "hidden_size": "int",
    "num_layers": "int",
    "dropout": "double",
    "num_classes": "int",
}
_REQUIRED_SETTINGS = ("hidden_size", "num_layers", "dropout")
_DEFAULTS_SQL = {
    "num_classes": str(N_CLASSES),
    "experiment_name": literal(EVALUATION_EXPERIMENT),
}
_FIRST_LINE_PATTERN = r"\A([^\n]*?)(?:\r?\n|\z)"

_SIDECAR_SCHEMA = f"""
    best_params map<string, string>, params map<string, string>, feature_names array<string>, label_col string,
    {", ".join(f"{alias} string" for aliases in ALIASES.values() for alias in aliases)}
"""


def get_latest_version(files: DataFrame, path: str) -> DataFrame:
    """Return ``model_id`` and the latest ``body`` of ``path`` for each model that has the file."""
    matches_path = f"file_path = {literal(path)}"
    return (
        files.where(matches_path)
        .groupBy("model_id")
        .agg(_latest_value("body", matches_path).alias("body"))
    )


def extract_model_metadata(files: DataFrame) -> DataFrame:
    """Return the schema, best parameters and ``checkpoint_path`` of each model with a training table.

    A checkpoint marked as best takes precedence over others in the models directory. The best trial's
    weights are a fallback only when the study has no best parameters. ``study_unreadable``
    is true if the study file exists but cannot be parsed.
    """
    is_study = f"file_path = {literal(STUDY)}"
    is_checkpoint = "startswith(file_path, 'models/') AND endswith(file_path, '.pth')"
    is_best_checkpoint = f"{is_checkpoint} AND endswith(file_path, '_best.pth')"
    models = files.groupBy("model_id").agg(
        _latest_value("body", f"file_path = {literal(TRAINING_TABLE)}").alias(
            "training_table"
        ),
        _latest_value("body", is_study).alias("study_text"),
        expr(f"bool_or({is_study})").alias("has_study"),
        coalesce(
            _latest_value("file_path", is_best_checkpoint),
            _latest_value("file_path", is_checkpoint),
        ).alias("saved_path"),
    )
    label_sql = f"if(array_contains(names, {literal(UPLOAD_LABEL)}), {literal(UPLOAD_LABEL)}, element_at(names, -1))"
    metadata_df = (
        models.withColumn(
            "header", regexp_extract("training_table", _FIRST_LINE_PATTERN, 1)
        )
        .where("header != ''")
        .withColumn("names", split("header", ","))
        .withColumn("study", parse_json_object("study_text", STUDY_JSON_SCHEMA))
        .selectExpr(
            "model_id",
            f"{label_sql} AS label_col",
            f"array_remove(names, {label_sql}) AS feature_names",
            f"{N_CLASSES} AS num_classes",
            *(f"{_study_setting_sql(name)} AS {name}" for name in _REQUIRED_SETTINGS),
            "has_study AND study IS NULL AS study_unreadable",
            "saved_path",
            f"if(size(study.best_params) > 0, NULL, {_best_trial_path_sql()}) AS trial_path",
        )
    )
    trial_files = (
        files.where("startswith(file_path, 'trials/')")
        .selectExpr("model_id", "file_path AS trial_path", "true AS trial_exists")
        .distinct()
    )
    return metadata_df.join(trial_files, ["model_id", "trial_path"], "left").selectExpr(
        "* EXCEPT (saved_path, trial_path, trial_exists)",
        "coalesce(saved_path, if(trial_exists, trial_path, NULL)) AS checkpoint_path",
    )


def resolve_settings(files: DataFrame) -> DataFrame:
    """Resolve each model's settings from the first complete ``source``: sidecar, then study, otherwise none."""
    source = f"""CASE WHEN {_is_complete_sql("sidecar")} THEN 'sidecar'
                      WHEN {_is_complete_sql("study")} THEN 'study' ELSE 'none' END"""
    return (
        files.groupBy("model_id")
        .agg(
            _latest_value("body", f"file_path = {literal(SIDECAR)}").alias(
                "sidecar_text"
            ),
            _latest_value("body", f"file_path = {literal(STUDY)}").alias("study_text"),
        )
        .withColumn("sidecar", parse_json_object("sidecar_text", _SIDECAR_SCHEMA))
        .withColumn(
            "study", parse_json_object("study_text", "best_params map<string, string>")
        )
        .selectExpr(
            "model_id",
            "sidecar.feature_names AS sidecar_feature_names",
            "sidecar.label_col AS sidecar_label_col",
            *(f"{_sidecar_setting_sql(name)} AS sidecar_{name}" for name in ALIASES),
            *(f"{_study_setting_sql(name)} AS study_{name}" for name in _NUMBER_TYPES),
        )
        .withColumn("source", expr(source))
        .selectExpr(
            "model_id",
            "source",
            *map(_resolved_setting_sql, (*ALIASES, "feature_names", "label_col")),
        )
    )


def sidecar_settings(files: DataFrame) -> DataFrame:
    """Parse each sidecar in ``body``, even if incomplete, and return its settings under their canonical names."""
    setting_exprs = [f"{_sidecar_setting_sql(name)} AS {name}" for name in ALIASES]
    sidecars = files.select(parse_json_object("body", _SIDECAR_SCHEMA).alias("sidecar"))
    return sidecars.selectExpr(
        *setting_exprs, "sidecar.feature_names", "sidecar.label_col"
    )


def resolve_evaluation_configs(files: DataFrame) -> DataFrame:
    """Join ``resolve_settings`` with the ``dataset`` path, ``body`` and ``header`` of each model's preferred table.

    ``label_col`` and ``features`` come from the resolved settings, or else are inferred from the header.
    ``missing`` lists features absent from the header, and ``extra`` lists unexpected columns.
    """
    paths_sql = array_literal(EVALUATION_TABLES)
    priority_sql = (
        f"struct(-array_position({paths_sql}, file_path), modified_at, file_id)"
    )
    tables = files.where(col("file_path").isin(*EVALUATION_TABLES)).groupBy("model_id")
    tables = tables.agg(
        expr(f"max_by(struct(file_path AS dataset, body), {priority_sql}) AS chosen")
    )
    models = with_header(
        resolve_settings(files).join(
            tables.select("model_id", "chosen.*"), "model_id", "left"
        )
    )
    default_label = literal(UPLOAD_LABEL)
    label_sql = f"coalesce(label_col, if(array_contains(header, {default_label}), {default_label}, try_element_at(header, -1)))"
    features_sql = (
        "if(size(feature_names) > 0, feature_names, array_remove(header, label_col))"
    )
    return (
        models.withColumn("label_col", expr(label_sql))
        .withColumn("features", expr(features_sql))
        .selectExpr(
            "* EXCEPT (feature_names)",
            "filter(features, name -> NOT nvl(array_contains(header, name), false)) AS missing",
            "array_except(header, array_append(features, label_col)) AS extra",
        )
    )


def best_trial_values(files: DataFrame) -> DataFrame:
    """Return ``model_id`` and ``best_value``, the highest finite trial value in each model's latest study."""
    studies = get_latest_version(files, STUDY).select(
        "model_id", parse_json_object("body", STUDY_JSON_SCHEMA).alias("study")
    )
    best_value_sql = (
        "array_max(filter(study.trials.value, value -> abs(value) < double('inf')))"
    )
    return studies.selectExpr("model_id", f"{best_value_sql} AS best_value")


def _latest_value(column: str, condition: str) -> Column:
    return expr(
        f"max_by({column}, struct(modified_at, file_id)) FILTER (WHERE {condition})"
    )


def _best_trial_path_sql() -> str:
    """Return SQL for the checkpoint path of the trial with the highest value, taking the first on ties."""
    best_value_sql = "array_max(filter(study.trials.value, value -> NOT isnan(value)))"
    best_trial_sql = f"get(study.trials, int(array_position(study.trials.value, {best_value_sql})) - 1)"
    return f"concat('trials/', {best_trial_sql}.number, '/state.pth')"


def _is_complete_sql(source: str) -> str:
    return " AND ".join(f"{source}_{name} IS NOT NULL" for name in _REQUIRED_SETTINGS)


def _resolved_setting_sql(name: str) -> str:
    """Return SQL that reads a setting from the selected source. Studies provide only numeric settings."""
    default_sql = _DEFAULTS_SQL.get(name, "NULL")
    study_sql = f"study_{name}" if name in _NUMBER_TYPES else "NULL"
    return f"""CASE source WHEN 'sidecar' THEN nvl(sidecar_{name}, {default_sql})
                           WHEN 'study' THEN nvl({study_sql}, {default_sql}) END AS {name}"""


def _cast_setting_sql(name: str, value_sql: str) -> str:
    return cast_field_sql(value_sql, _NUMBER_TYPES.get(name, "string"))


def _study_setting_sql(name: str) -> str:
    return _cast_setting_sql(name, f"study.best_params['{name}']")


def _sidecar_setting_sql(name: str) -> str:
    """Return SQL for the first alias found in the sidecar's first non-empty section, else the top-level ``name``."""
    lookup_sql = """CASE WHEN size(sidecar.best_params) > 0 THEN sidecar.best_params['{0}']
                         WHEN size(sidecar.params) > 0 THEN sidecar.params['{0}'] ELSE sidecar.{0} END""".format
    candidates = [*map(lookup_sql, ALIASES[name]), f"sidecar.{name}"]
    return f"coalesce({', '.join(_cast_setting_sql(name, candidate) for candidate in candidates)})"
