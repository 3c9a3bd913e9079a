"""Streaming state for validation curves, split into pages with a bounded number of epochs."""

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import timestamp_micros
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from cardsieve.functions.numeric import nan_to_null
from cardsieve.functions.shipping import register_module_by_value

register_module_by_value(__name__)

_PAGE_FIELD_TYPES = {
    "epoch": "int",
    "val_accuracy": "double",
    "logged_at": "bigint",
    "entry_id": "bigint",
}
_PAGE_SCHEMA = ", ".join(
    f"{name} array<{dtype}>" for name, dtype in _PAGE_FIELD_TYPES.items()
)


def stream_updated_pages(entries_df: DataFrame, epochs_per_page: int) -> DataFrame:
    """Emit the latest validation entry for every epoch in each page updated by a micro-batch."""
    keyed_df = entries_df.selectExpr(
        "* EXCEPT (logged_at)",
        "unix_micros(logged_at) AS logged_at",
        f"epoch DIV {epochs_per_page} AS page",
    )
    pages_df = keyed_df.groupBy("run_id", "page").applyInPandasWithState(
        _update_page_state,
        f"run_id bigint, {_PAGE_SCHEMA}",
        _PAGE_SCHEMA,
        "update",
        GroupStateTimeout.NoTimeout,
    )
    epochs_df = pages_df.selectExpr(
        "run_id", f"inline(arrays_zip({', '.join(_PAGE_FIELD_TYPES)}))"
    )
    restored_cols = {
        "val_accuracy": nan_to_null("val_accuracy"),
        "logged_at": timestamp_micros("logged_at"),
    }
    return epochs_df.withColumns(restored_cols)


def _update_page_state(
    key: tuple, arrivals: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    latest_by_epoch = (
        {entry[0]: entry for entry in zip(*state.get, strict=True)}
        if state.exists
        else {}
    )
    for pdf in arrivals:
        for entry in zip(
            *(pdf[name].tolist() for name in _PAGE_FIELD_TYPES), strict=True
        ):
            epoch, _, *sort_key = entry
            if (
                epoch not in latest_by_epoch
                or tuple(sort_key) > latest_by_epoch[epoch][2:]
            ):
                latest_by_epoch[epoch] = entry
    page = tuple(map(list, zip(*latest_by_epoch.values(), strict=True)))
    state.update(page)
    yield pd.DataFrame([(key[0], *page)], columns=["run_id", *_PAGE_FIELD_TYPES])
