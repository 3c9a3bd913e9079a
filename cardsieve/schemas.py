"""Declared schemas of the input tables and of the JSON documents inside them."""

from cardsieve.defaults import FEATURES

# The hyper-parameters of a search trial, with their types.
TRIAL_PARAM_TYPES = {
    "hidden_size": "int",
    "num_layers": "int",
    "dropout": "double",
    "learning_rate": "double",
    "batch_size": "int",
    "num_epochs": "int",
    "optimizer": "string",
}
TRIAL_PARAMS = f"struct<{', '.join(f'{name}: {kind}' for name, kind in TRIAL_PARAM_TYPES.items())}>"

CARD_TXNS_SCHEMA = f"""
    txn_id bigint, account_id bigint, txn_time timestamp, received_at timestamp,
    channel string, merchant string, memo string,
    {", ".join(f"{name} double" for name in FEATURES)}, label int
"""
RUN_SCORES_SCHEMA = (
    "run_id bigint, txn_id bigint, scored_at timestamp, y_true int, logits array<float>"
)
CSV_UPLOADS_SCHEMA = "upload_id bigint, file_name string, uploaded_at timestamp, sample_percent int, body string"
SEARCH_TRIALS_SCHEMA = f"""
    study_id bigint, trial_number bigint, trial_state string, objective double,
    params {TRIAL_PARAMS}, finished_at timestamp
"""
RUN_LOG_SCHEMA = """
    entry_id bigint, run_id bigint, experiment string, kind string, entry_key string,
    text_value string, num_value double, step bigint, logged_at timestamp
"""
MODEL_WEIGHTS_SCHEMA = (
    "checkpoint_name string, tensor string, shape array<int>, weights array<float>"
)
SAVED_SCALERS_SCHEMA = "checkpoint_name string, feature_no int, feature string, data_min double, data_max double"
TRIAL_DOCS_SCHEMA = "doc_id bigint, study_id bigint, written_at timestamp, body string"
EVAL_BUNDLES_SCHEMA = (
    "bundle_id bigint, model_id bigint, created_at timestamp, body string"
)
MODEL_FILES_SCHEMA = "file_id bigint, model_id bigint, file_path string, modified_at timestamp, body string"

# The tables whose layout never varies. Transactions are not among them: a delivery may lack features.
FIXED_SCHEMAS = {
    "run_scores": RUN_SCORES_SCHEMA,
    "csv_uploads": CSV_UPLOADS_SCHEMA,
    "search_trials": SEARCH_TRIALS_SCHEMA,
    "run_log": RUN_LOG_SCHEMA,
    "model_weights": MODEL_WEIGHTS_SCHEMA,
    "saved_scalers": SAVED_SCALERS_SCHEMA,
    "trial_docs": TRIAL_DOCS_SCHEMA,
    "eval_bundles": EVAL_BUNDLES_SCHEMA,
    "model_files": MODEL_FILES_SCHEMA,
}

TRIAL_JSON_SCHEMA = f"""
    trial_number bigint, tracking_run_id string, params {TRIAL_PARAMS},
    metrics struct<val_accuracy: double, val_precision: double, val_recall: double,
                   val_f1: double, val_loss: double>
"""
TRIAL_LOSSES_JSON_SCHEMA = (
    "trial_number bigint, metrics struct<train_losses: array<double>>"
)

# Variants stand where layouts differ: a feature list may be an array or a word, a metric anything.
BUNDLE_JSON_SCHEMA = """
    dataset string, model_checkpoint string, device string, input_size int, norm_type string,
    hparams struct<hidden_size: int, num_layers: int, dropout: double, num_classes: int,
                   feature_names_used: variant>,
    diagnostics struct<feature_mismatch: struct<extra: array<string>>, chosen_pos_index: int>,
    metrics_argmax map<string, variant>, metrics_threshold_sweep map<string, variant>
"""
# Parameters are read as text, since their numbers may be quoted.
STUDY_JSON_SCHEMA = """
    study_name string, best_params map<string, string>,
    trials array<struct<number: bigint, value: double, params: map<string, string>, state: string>>
"""
