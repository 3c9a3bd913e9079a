"""Generators for a directory of edge-case tables. All data, including the malformed text, is synthetic.

Every table is skewed: one hot key, and often one group of exact duplicates, holds about a third of the rows.
"""

import json
import random

from cardsieve import schemas
from cardsieve.defaults import FEATURES, UPLOAD_FEATURES
from tests.support import INF, NAN, at, stored, write_rows

HEADER = ",".join([*UPLOAD_FEATURES, "Class"])
MALFORMED_DOCUMENTS = [
    None,
    "",
    " ",
    "[]",
    '[{"trial_number": 1}]',
    "null",
    "7",
    '{"trial_number": 1',
    "{} x",
    "{}{}",
]
NEAR_MISS_KEYS = [
    "val_acc_epoch_",
    "val_acc_epoch_1234567890",
    "Val_acc_epoch_1",
    "val_acc_epoch_1\n",
    "xval_acc_epoch_1",
]


def write_all_tables(output_dir, sample_dir):
    """Write all edge-case tables as Parquet, copying the trained models from the sample data."""
    rng = random.Random(7)
    orphan_scalers = [
        {
            "checkpoint_name": "stray",
            "feature_no": 0,
            "feature": "V3",
            "data_min": 0.0,
            "data_max": 1.0,
        }
    ]
    tables = {
        "card_txns": (schemas.CARD_TXNS_SCHEMA, card_txns(rng)),
        "run_scores": (schemas.RUN_SCORES_SCHEMA, run_scores(rng)),
        "csv_uploads": (schemas.CSV_UPLOADS_SCHEMA, csv_uploads(rng)),
        "search_trials": (schemas.SEARCH_TRIALS_SCHEMA, search_trials(rng)),
        "run_log": (schemas.RUN_LOG_SCHEMA, run_log(rng)),
        "trial_docs": (schemas.TRIAL_DOCS_SCHEMA, trial_docs(rng)),
        "eval_bundles": (schemas.EVAL_BUNDLES_SCHEMA, eval_bundles(rng)),
        "model_files": (schemas.MODEL_FILES_SCHEMA, model_files(rng)),
        "embeddings": ("vec_id bigint, embedding array<float>", embeddings(rng)),
        "orders": ("o_orderkey bigint, o_orderstatus string", orders(rng)),
        "model_weights": (
            schemas.MODEL_WEIGHTS_SCHEMA,
            stored(sample_dir, "model_weights"),
        ),
        "saved_scalers": (
            schemas.SAVED_SCALERS_SCHEMA,
            stored(sample_dir, "saved_scalers") + orphan_scalers,
        ),
    }
    for name, (schema, rows) in tables.items():
        rng.shuffle(rows)
        write_rows(output_dir / f"{name}.parquet", schema, rows)


def card_txns(rng):
    rows = []
    for txn_id in range(400):
        label = rng.choices([0, 1, None, 7], [70, 24, 5, 1])[0]
        values = {name: rng.gauss(-2.0 * (label == 1), 1) for name in FEATURES}
        values |= {
            "v1": 1e9 + rng.randrange(1000),
            "v2": 0.1,
            "v5": None,
            "v6": 3.0 if txn_id == 5 else NAN,
            "v7": rng.choice([-0.0, 0.0, 1.0]),
            "v8": 2 * values["v3"] + rng.gauss(0, 0.3),
            "v13": -values["v4"] + rng.gauss(0, 1),
            # v15 varies overall but is constant where v19 is non-null.
            "v15": 0.3 if txn_id % 2 else values["v15"],
            "v19": values["v19"] if txn_id % 2 else None,
        }
        invalid_values = {
            name: rng.choice([None, NAN, INF, -INF])
            for name in FEATURES
            if txn_id and rng.random() < 0.01
        }
        metadata = {
            "txn_id": txn_id,
            "account_id": rng.choices([1, None, rng.randrange(2, 20)], [40, 3, 57])[0],
            "txn_time": (
                None if txn_id % 40 == 7 else at(rng.randrange(-20, 100) * 3600)
            ),
            "received_at": at(txn_id),
            "channel": rng.choice(["web", "Web", "web ", "", None]),
            "merchant": (
                ["\N{REPLACEMENT CHARACTER}", "\N{PAW PRINTS}"][txn_id % 2]
                if txn_id > 1
                else None
            ),
            "memo": 'a "quoted",\r\nsecond \\ line' if txn_id == 3 else None,
            "label": label,
        }
        rows.append(metadata | values | invalid_values)
    return rows + rows[:8] + [rows[0]] * 200


def run_scores(rng):
    def random_logits(y, scale=1.0, digits=6):
        return [0.0, round(scale * rng.gauss(2 * y - 1, 1), digits)]

    logit_factories = {
        1: random_logits,
        2: lambda y: random_logits(y, digits=0),
        3: lambda y: random_logits(1 - y),
        4: lambda y: [0.5, 0.5],
        5: lambda y: random_logits(y, scale=3000),
        6: lambda y: [rng.random() for _ in range(3)],
        7: lambda y: rng.choice(
            [
                None,
                [],
                [1.0],
                [NAN, 0.0],
                [0.0, INF],
                [-INF, 0.0],
                [None, 1.0],
                [-0.0, 0.0],
            ]
        ),
        8: lambda y: [1e-6 * rng.gauss(-y, 1), 1.0],
    }
    scores = [
        (run_id, y, logit_factories[run_id](y))
        for run_id in [*logit_factories, 1, 1, 1]
        for y in rng.choices([0, 1], [3, 1], k=70)
    ]
    scores += [
        (9, 1, random_logits(1)),
        (9, 1, random_logits(0)),
        (10, 0, [3.0, 0.0]),
        (10, None, [0.0, 1.0]),
        (6, 2, [0.0, 0.0, 1.0]),
    ]
    scores += [(11, y, [0.0, margin]) for y in (0, 1) for margin in (-1.0, 2.0)] + [
        (11, 5, [1.0, 0.0]),
        (11, -1, [1.0]),
    ]
    rows = [
        {
            "run_id": run_id,
            "txn_id": rng.choice([0, rng.randrange(450), rng.randrange(450)]),
            "scored_at": rng.choice(
                [None, *(at(hours * 3600 - 1) for hours in (0, 12, 24, 25, 48))]
            ),
            "y_true": y,
            "logits": values,
        }
        for run_id, y, values in scores
    ]
    return rows + [rows[0]] * 60


def csv_uploads(rng):
    def make_line(last="1", first=None):
        return ",".join(
            [
                first or f"{rng.random():.3f}",
                *(f"{rng.random():.3f}" for _ in range(11)),
                last,
            ]
        )

    numeric_cases = [
        "1e-3",
        "+.5",
        "5.",
        "-1E+2",
        '"0.25"',
        " 1",
        "1 ",
        "1d",
        "0x1p3",
        "NaN",
        "inf",
        "1e39",
        "1e999",
        ".",
    ]
    numeric_cases += [
        "1.2.3",
        '"',
        '""',
        '"1"2"',
        "1\r",
        "\N{ARABIC-INDIC DIGIT ONE}",
        "1e",
        "--1",
    ]
    labels = ["0", "1.0", "-0", "1e0", "2", "0.5", "1.0000000001", "yes", "", '"1"']
    bodies = [
        "\n".join([HEADER, *(make_line(rng.choice("0001")) for _ in range(600))]),
        "\n".join(
            [
                HEADER,
                *(make_line(first=field) for field in numeric_cases),
                *map(make_line, labels),
                "1,2",
                make_line() + ",",
                " ",
            ]
        ),
        "\N{BYTE ORDER MARK}\r\n\n"
        + "\r\n\r\n".join([HEADER, make_line(), make_line("0"), ""]),
        "\n".join(
            [
                ",".join(f'"{name}"' for name in reversed(HEADER.split(","))),
                make_line("0.5", "1"),
                make_line("7", "0"),
            ]
        ),
        "\n".join(
            [
                f"id,{HEADER},V3,id",
                *(f"{row_id},{make_line()},x,-{row_id}" for row_id in range(5)),
            ]
        ),
        "\n".join([HEADER.replace("V9", " V9"), make_line(), make_line()]),
        "\n".join([HEADER.lower(), make_line()]),
        "V3,,Class\n4,,inf\n4,NaN\n4,,1,9",
        *(HEADER, HEADER + "\r", "\N{BYTE ORDER MARK}", "\r\n\n", "", None),
    ]
    sample_percents = [50, None, 0, 100, 101, 10]
    return [
        {
            "upload_id": upload_id,
            "file_name": "a.csv",
            "uploaded_at": at(0),
            "body": body,
        }
        | {"sample_percent": sample_percents[upload_id % len(sample_percents)]}
        for upload_id, body in enumerate([*bodies, bodies[1]])
    ]


def random_trial_params(rng):
    return {
        "hidden_size": rng.choice([64, 128, 1000]),
        "num_layers": rng.choice([1, 2, None]),
        "dropout": rng.random(),
        "learning_rate": rng.choice([0.0, 10 ** rng.uniform(-6, 0)]),
        "batch_size": 64,
        "num_epochs": rng.randrange(50),
        "optimizer": rng.choice(["Adam", "Adam", "adam", None]),
    }


def search_trials(rng):
    objective_factories = {
        1: lambda: rng.choice([round(rng.random(), 1)] * 6 + [None, NAN, INF]),
        2: lambda: None,
        3: lambda: -1.0,
    }
    rows = [
        {
            "study_id": study_id,
            "trial_number": 2 * trial_index,
            "trial_state": rng.choice(["COMPLETE", "FAIL", "RUNNING", "complete"]),
            "objective": objective_factories.get(study_id, rng.random)(),
            "params": None if rng.random() < 0.1 else random_trial_params(rng),
        }
        for study_id, n_trials in enumerate([1, 120, 4, 3, 9, 30, 2])
        for trial_index in range(n_trials)
    ]
    return rows + rows[:20] + [rows[9]] * 80


def trial_docs(rng):
    def make_record(trial_number):
        losses = rng.choice([[0.5, NAN, 0.25], [], [1, None], [0.5, NAN], None])
        metrics = {
            "val_accuracy": 1.0,
            "val_f1": rng.choice([0.5, NAN, 1]),
            "Val_Loss": 3,
            "train_losses": losses,
        }
        return {
            "trial_number": trial_number,
            "params": random_trial_params(rng),
            "metrics": metrics,
            "tracking_run_id": str(trial_number),
        }

    bodies = [
        json.dumps(make_record(rng.choice([0, 2 * rng.randrange(40)])), indent=1)
        for _ in range(200)
    ]
    bodies += [
        *MALFORMED_DOCUMENTS,
        "{}",
        ' {"metrics": null, "params": 3, "more": {"a": [1]}}\n',
    ]
    return [
        {
            "doc_id": doc_id,
            "study_id": rng.choice([1, 1, 3]),
            "written_at": at(rng.randrange(3)),
            "body": body,
        }
        for doc_id, body in enumerate(bodies)
    ]


def run_log(rng):
    entries = []
    for run_id, n_epochs in enumerate([300, 11, 10, 9, 25, 25, 40, 40, 1]):
        for epoch in (
            epoch for epoch in range(n_epochs) if run_id < 4 or rng.random() < 0.9
        ):
            base_accuracy = round(
                min(epoch, 0.7 * n_epochs) / n_epochs + 0.01 * rng.random(), 3
            )
            accuracy = {1: 0.5, 2: 0.0, 3: NAN}.get(
                run_id, rng.choice([base_accuracy] * 12 + [None, INF])
            )
            entries.append((run_id, "metric", f"val_acc_epoch_{epoch}", None, accuracy))
            entries += [
                (run_id, "metric", f"train_loss_epoch_{epoch + 1}", None, rng.random())
            ] * (epoch % 2)
            entries += [
                (
                    run_id,
                    "metric",
                    f"val_acc_epoch_0{epoch}",
                    None,
                    rng.choice([None, 0.1]),
                )
            ] * (epoch == 4 < run_id)
    for key in NEAR_MISS_KEYS:
        entries.append((0, "metric", key, None, 9.0))
    for run_id in [*range(60), *range(20)]:
        entries.append(
            (
                run_id,
                "metric",
                "val_f1",
                None,
                rng.choice([0.5, 0.5, 0.5, 0.75, rng.random(), NAN, None]),
            )
        )
        kind = rng.choice(["tag", "param"])
        key = rng.choice(["phase", "optimizer"])
        entries.append((run_id, kind, key, rng.choice(["a", None]), None))
    columns = ("run_id", "kind", "entry_key", "text_value", "num_value")
    rows = [
        dict(zip(columns, entry, strict=True))
        | {
            "entry_id": entry_id,
            "experiment": rng.choice("aaaaA"),
            "step": 0,
            "logged_at": at(rng.randrange(3)),
        }
        for entry_id, entry in enumerate(
            [*entries, (0, "tag", "val_acc_epoch_999", None, 9.0)]
        )
    ]
    return rows + rows[:30] + [rows[5]] * 300


def eval_bundles(rng):
    def make_bundle():
        metrics = {
            "accuracy": rng.choice([0.5, 0.5, 1, rng.random()]),
            "roc_auc": rng.choice([None, rng.random()]),
        }
        metrics |= {
            "Accuracy": 1e-30,
            "a.b c": 2,
            "model_id": 3,
            "note": "0.5",
            "done": True,
            "list": [1],
        }
        return {
            "dataset": rng.choice(["a/b/test.csv", "test.csv", "a/", None]),
            "model_checkpoint": "models/x.pth",
            "input_size": 12,
            "hparams": {
                "hidden_size": 64,
                "dropout": 0,
                "feature_names_used": rng.choice([["V3"], [], "[V3]", 3, None]),
            },
            "diagnostics": rng.choice(
                [None, {"chosen_pos_index": 0, "feature_mismatch": {"extra": []}}]
            ),
            "metrics_argmax": metrics,
            "metrics_threshold_sweep": rng.choice([{}, None, {"best_threshold": 0.08}]),
        }

    bodies = [
        *(json.dumps(make_bundle(), indent=2) for _ in range(80)),
        *MALFORMED_DOCUMENTS,
        "{}",
    ]
    return [
        {
            "bundle_id": bundle_id,
            "model_id": rng.choice([1, 1, 1, 1, 2, None]),
            "created_at": at(bundle_id % 9),
            "body": body,
        }
        for bundle_id, body in enumerate(bodies)
    ]


def model_files(rng):
    full_params = {"hidden_size": 64, "num_layers": 2, "dropout": 0}
    trials = [
        {"number": 2, "value": None},
        {"number": 1, "value": 0.9},
        {"number": 0, "value": 0.9, "params": full_params},
    ]
    sidecars = [
        {
            "best_params": full_params,
            "params": {"hidden_size": 1},
            "n_classes": 5,
            "experiment_name": "a",
            "label_col": "y",
        },
        {
            "best_params": {},
            "params": {
                "hsz": 1,
                "hidden_dim": "96.9",
                "layers": 2.7,
                "p_drop": "1e-1",
                "run_id": "r",
            },
        },
        {
            "best_params": {"hidden_size": "wide", "hsz": 32, "n_layers": 1},
            "dropout": 0.5,
            "feature_names": ["V3"],
        },
        {"best_params": {"other": None}, "hsz": 1, "layers": 1, "p_drop": 1},
        {
            "params": None,
            "hsz": "128",
            "num_layers": None,
            "layers": 1,
            "dropout_rate": 0.1,
            "n_classes": 3,
        },
        {"hidden_size": 64, "num_layers": 1, "dropout": True},
    ]
    studies = [
        {"best_params": best_params, "trials": trials}
        for best_params in (full_params | {"num_classes": 3}, {}, None, {"hsz": 1})
    ]
    bodies_by_path = {
        "data/train.csv": [
            "a,Class,b\r\n1,2,3",
            "a,b,a\n1",
            "only",
            "\na,b",
            "\r\n",
            " a,,Class,Class",
            "",
            None,
        ],
        "models/model_info.json": [*map(json.dumps, sidecars), "{", "[]"],
        "study/study_results.json": [
            *map(json.dumps, [*studies, {"trials": []}, {"trials": trials}]),
            "{} x",
        ],
    }
    weight_paths = [
        "models/a_best.pth",
        "models/b_best.pth",
        "models/a_BEST.pth",
        "models/c.pth",
        "models/c.pth.tmp",
    ]
    weight_paths += ["Models/d.pth", "trials/0/state.pth", *["trials/1/state.pth"] * 4]
    paths = [
        (model_id, path)
        for model_id in [*range(120), *[0] * 60]
        for path in [*bodies_by_path, *rng.sample(weight_paths, 2)]
    ]
    return [
        {
            "file_id": file_id,
            "model_id": model_id,
            "file_path": path,
            "modified_at": at(rng.randrange(2)),
        }
        | {"body": rng.choice(bodies_by_path.get(path, [None]))}
        for file_id, (model_id, path) in enumerate(paths)
        if rng.random() < 0.9
    ]


def embeddings(rng):
    vectors = [
        [rng.gauss(0, 1), 0.5, rng.choice([NAN, None, INF, rng.random()]), rng.random()]
        for _ in range(60)
    ]
    vectors = [vector[: rng.choice([0, 2, 4, 4, 4])] for vector in vectors] + [
        None,
        [1.0] * 6,
    ]
    return [
        {"vec_id": vec_id, "embedding": vector} for vec_id, vector in enumerate(vectors)
    ]


def orders(rng):
    statuses = (
        ["F"] * 40
        + ["f", "", "\N{PAW PRINTS}", "\N{REPLACEMENT CHARACTER}"] * 4
        + [None, "once"]
    )
    return [
        {"o_orderkey": rng.getrandbits(62), "o_orderstatus": status}
        for status in statuses
    ]
