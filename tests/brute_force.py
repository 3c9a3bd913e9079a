"""Brute-force reference implementations of computations that cannot be expressed in SQL."""

import math
import re
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np

from tests.support import stored

THRESHOLDS = [0.01 + step * (0.98 / 98) for step in range(99)]


def is_finite(value):
    return value is not None and math.isfinite(value)


def sigmoid(x):
    return np.exp(-np.logaddexp(0, -x))


def load_tensors(data_dir, checkpoint_name="best"):
    rows = [
        row
        for row in stored(data_dir, "model_weights")
        if row["checkpoint_name"] == checkpoint_name
    ]
    return {
        row["tensor"]: np.array(row["weights"], float).reshape(row["shape"])
        for row in rows
    }


def load_scaler(data_dir, checkpoint_name="best"):
    """Return a function that min-max scales a transaction's features, or returns None if any is not finite."""
    ranges = [
        row
        for row in stored(data_dir, "saved_scalers")
        if row["checkpoint_name"] == checkpoint_name
    ]
    ranges.sort(key=lambda row: row["feature_no"])

    def scale(txn):
        if not all(is_finite(txn[row["feature"]]) for row in ranges):
            return None
        return [
            (txn[row["feature"]] - row["data_min"])
            / (row["data_max"] - row["data_min"] or 1)
            for row in ranges
        ]

    return scale


def compute_margin(tensors, sequence):
    logits = compute_logits(tensors, sequence)
    return float(logits[1] - logits[0])


def compute_logits(tensors, sequence):
    """Run a layer-by-layer forward pass on one sequence in double precision."""

    def dense(name, x):
        return tensors[f"{name}.weight"] @ x + tensors[f"{name}.bias"]

    input_layer = (
        "input_projection" if "input_projection.weight" in tensors else "dense_input"
    )
    outputs = [np.maximum(dense(input_layer, np.array(step)), 0) for step in sequence]
    for layer in range(sum(name.startswith("gru.weight_ih") for name in tensors)):
        state = np.zeros_like(outputs[0])
        for position, x in enumerate(outputs):
            input_gates = np.split(
                tensors[f"gru.weight_ih_l{layer}"] @ x
                + tensors[f"gru.bias_ih_l{layer}"],
                3,
            )
            hidden_gates = np.split(
                tensors[f"gru.weight_hh_l{layer}"] @ state
                + tensors[f"gru.bias_hh_l{layer}"],
                3,
            )
            reset = sigmoid(input_gates[0] + hidden_gates[0])
            update = sigmoid(input_gates[1] + hidden_gates[1])
            state = outputs[position] = (1 - update) * np.tanh(
                input_gates[2] + reset * hidden_gates[2]
            ) + update * state
    x = outputs[-1]
    for fc_index in (1, 2):
        x = dense(f"fc{fc_index}", x)
        for norm in (
            name
            for name in (f"bn{fc_index}", f"ln{fc_index}")
            if f"{name}.weight" in tensors
        ):
            mean = tensors.get(f"{norm}.running_mean", x.mean())
            variance = tensors.get(f"{norm}.running_var", x.var())
            x = (x - mean) / np.sqrt(variance + 1e-5) * tensors[
                f"{norm}.weight"
            ] + tensors[f"{norm}.bias"]
        x = np.maximum(x, 0)
    return dense("fc3", x)


def parse_csv_lines(body):
    """Split each non-empty line of a CSV file into fields."""
    lines = filter(None, re.split("\r?\n", (body or "").removeprefix("\ufeff")))
    return [
        [re.sub(r'(?s)\A"(.*)"\Z', r"\1", field) for field in line.split(",")]
        for line in lines
    ]


def parse_valid_lines(body, features, label):
    """Yield (row number, features, label) for each line with valid values in the feature and label columns."""
    header, *lines = parse_csv_lines(body) or [[]]
    for row_no, fields in enumerate(
        lines if {*features, label} <= set(header) else [], 1
    ):
        selected = (
            [fields[header.index(name)] for name in (*features, label)]
            if len(fields) == len(header)
            else [""]
        )
        if all(
            re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", field)
            for field in selected
        ):
            *values, y = map(float, selected)
            if y in (0, 1) and max(map(abs, values)) <= float(np.finfo(np.float32).max):
                yield row_no, np.float32(values).tolist(), int(y)


def score_transactions(data_dir, checkpoint_name="best"):
    """Return (transaction, margin) pairs. The margin is None if the transaction cannot be scored."""
    tensors = load_tensors(data_dir, checkpoint_name)
    scale = load_scaler(data_dir, checkpoint_name)
    return [
        (txn, scale(txn) and compute_margin(tensors, [scale(txn)]))
        for txn in stored(data_dir, "card_txns")
    ]


def get_labels_and_margins(data_dir, checkpoint_name="best"):
    scored = score_transactions(data_dir, checkpoint_name)
    valid_pairs = [
        (txn["label"], margin)
        for txn, margin in scored
        if margin is not None and txn["label"] in (0, 1)
    ]
    return np.array(valid_pairs).T


def load_runs_with_both_classes(data_dir):
    """Return labels and margins by run ID, for runs that contain both classes."""
    runs = defaultdict(list)
    for row in stored(data_dir, "run_scores"):
        logits = row["logits"] or []
        if row["y_true"] in (0, 1) and len(logits) == 2 and all(map(is_finite, logits)):
            runs[row["run_id"]].append((row["y_true"], logits[1] - logits[0]))
    return {
        run_id: np.array(rows).T
        for run_id, rows in runs.items()
        if len({y for y, _ in rows}) == 2
    }


def roc_auc(y_true, scores):
    pairwise_diffs = scores[y_true == 1][:, None] - scores[y_true == 0][None, :]
    return float((np.sign(pairwise_diffs).mean() + 1) / 2)


def average_precision(y_true, scores):
    return float(
        np.mean([y_true[scores >= score].mean() for score in scores[y_true == 1]])
    )


def compute_confusion_counts(y_true, y_pred):
    counts = Counter(zip(map(int, y_true), map(int, y_pred), strict=True))
    return {
        "tn": counts[0, 0],
        "fp": counts[0, 1],
        "fn": counts[1, 0],
        "tp": counts[1, 1],
    }


def compute_class_metrics(tn, fp, fn, tp):
    """Return support, precision, recall and F1 for classes 0 and 1, using exact fractions."""
    return [
        {
            "support": true_pos + false_neg,
            "precision": Fraction(true_pos, true_pos + false_pos or 1),
            "recall": Fraction(true_pos, true_pos + false_neg or 1),
            "f1": Fraction(2 * true_pos, 2 * true_pos + false_neg + false_pos or 1),
        }
        for true_pos, false_neg, false_pos in ((tn, fp, fn), (tp, fn, fp))
    ]


def weighted(metric_name, counts):
    class_metrics = compute_class_metrics(**counts)
    return sum(
        metrics[metric_name] * metrics["support"] for metrics in class_metrics
    ) / sum(counts.values())


def best_threshold(y_true, probabilities):
    """Return the lowest threshold that maximizes weighted F1, along with that F1 score."""
    scores = [
        weighted("f1", compute_confusion_counts(y_true, probabilities >= threshold))
        for threshold in THRESHOLDS
    ]
    return THRESHOLDS[scores.index(max(scores))], float(max(scores))
