"""Column names and defaults shared by the fraud jobs."""

LABEL = "label"
TXN_ID = "txn_id"

# The anonymised components of a transaction, and its amount.
FEATURES = (*(f"v{i}" for i in range(1, 29)), "amount")
MEASURES = (*FEATURES, LABEL)

# The features that models are trained on, in input order.
MODEL_FEATURES = (
    "v3",
    "v4",
    "v9",
    "v10",
    "v11",
    "v12",
    "v14",
    "v16",
    "v17",
    "v18",
    "v21",
    "v22",
)

# The corresponding column names in uploaded CSV files.
UPLOAD_FEATURES = tuple(name.upper() for name in MODEL_FEATURES)
UPLOAD_LABEL = "Class"

N_CLASSES = 2
DEFAULT_CHECKPOINT = "best"
DEVICE = "cpu"
OPERATING_THRESHOLD = 0.08
EVALUATION_EXPERIMENT = "fraud_detection_evaluation"
SEQUENCE_LENGTH = 10
SAMPLE_PERCENT = 20
EARLY_STOPPING_PATIENCE = 10
SEED = 42
