"""An inverted index of trigrams, and the Boolean query that a regular expression puts to it.

Every match of ``AKIA[A-Z0-9]+`` holds the trigrams ``aki`` and ``kia``, so only documents that are in both
posting lists can match (Cox, 2012). The index holds ASCII trigrams in lower case, and so serves patterns
of either case. Building and searching it takes built-in functions only.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import groupby
from re import _parser as regex_syntax

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_union,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    inline,
    lit,
    lower,
    map_from_entries,
    regexp_extract_all,
    sort_array,
    struct,
    try_element_at,
)

# A posting list covers this many consecutive ids, which bounds it for even the most common trigram.
IDS_PER_BLOCK = 1024
# A part of a pattern with more spellings than this is taken to match anything.
_MAX_EXPANSIONS = 12


@dataclass(frozen=True)
class AllOf:
    """Documents that satisfy every part. Without parts, all documents."""

    parts: frozenset


@dataclass(frozen=True)
class AnyOf:
    """Documents that satisfy at least one part."""

    parts: frozenset


Query = str | AllOf | AnyOf
MATCH_ALL = AllOf(frozenset())


def build_trigram_query(pattern: str) -> Query:
    """A condition that every text with a match satisfies; ``EVERYTHING`` if no trigram is mandatory."""
    return _sequence_query(regex_syntax.parse(pattern))


def min_match_length(pattern: str) -> int:
    """The length of the shortest text that a pattern can match."""
    return regex_syntax.parse(pattern).getwidth()[0]


def trigrams_in(query: Query) -> set[str]:
    """The trigrams that a query asks about."""
    return (
        {query}
        if isinstance(query, str)
        else set().union(*map(trigrams_in, query.parts))
    )


def build_index(docs: DataFrame, only: Iterable[str] | None = None) -> DataFrame:
    """The posting lists (trigram, block, doc_ids) of whole texts, for all trigrams or ``only`` some.

    A full index can be stored and serves any later pattern. Rows without an id or a text are not in it.
    """
    pattern = r"\p{ASCII}{3}" if only is None else _trie_pattern(sorted(only))
    found = array_distinct(regexp_extract_all("text", lit(f"(?i)(?=({pattern}))"), 1))
    postings = docs.where("doc_id IS NOT NULL").select(
        col("doc_id").cast("bigint"), explode(found).alias("found")
    )
    lists = postings.groupBy(
        lower("found").alias("trigram"), expr(f"doc_id DIV {IDS_PER_BLOCK} AS block")
    )
    return lists.agg(sort_array(collect_set("doc_id")).alias("doc_ids"))


def search_index(index: DataFrame, queries: Sequence[Query]) -> DataFrame:
    """Each ``doc_id`` that satisfies some of the queries, with their positions as ``satisfied``.

    Queries for ``EVERYTHING`` need no index and are passed over; there must be one other.
    """
    wanted = index.where(
        col("trigram").isin(sorted(set().union(*map(trigrams_in, queries))))
    )
    lists = map_from_entries(collect_list(struct("trigram", "doc_ids"))).alias("lists")
    answers = [
        struct(lit(number).alias("number"), _matching_doc_ids(query).alias("doc_ids"))
        for number, query in enumerate(queries)
        if query != MATCH_ALL
    ]
    hits = wanted.groupBy("block").agg(lists).select(inline(array(*answers)))
    hits = hits.select("number", explode("doc_ids").alias("doc_id"))
    return hits.groupBy("doc_id").agg(collect_list("number").alias("satisfied"))


def _matching_doc_ids(query: Query) -> Column:
    if isinstance(query, str):
        return coalesce(
            try_element_at("lists", lit(query)), array().cast("array<bigint>")
        )
    combine = array_intersect if isinstance(query, AllOf) else array_union
    return reduce(
        combine,
        map(
            _matching_doc_ids,
            sorted(query.parts, key=lambda part: sorted(trigrams_in(part))),
        ),
    )


def _trie_pattern(words: Sequence[str]) -> str:
    """A pattern for sorted words of one length. Sharing their beginnings lets most positions fail at once."""
    if words == [""]:
        return ""
    tails = {
        f"\\x{ord(first):02x}": [word[1:] for word in own]
        for first, own in groupby(words, lambda word: word[0])
    }
    return f"(?:{'|'.join(first + _trie_pattern(rest) for first, rest in tails.items()) or '(?!)'})"


def _sequence_query(items: Iterable[tuple]) -> Query:
    """Spell out a sequence for as long as its spellings are few, then require one of them and start afresh."""
    required, run = [], {""}
    for item in items:
        own = _expand_item(item)
        if own is not None and len(run) * len(own) <= _MAX_EXPANSIONS:
            run = {before + after for before in run for after in own}
        else:
            required += [
                _literals_query(run),
                _inner_query(item) if own is None else MATCH_ALL,
            ]
            run = own or {""}
    return _all_of([*required, _literals_query(run)])


def _inner_query(item: tuple) -> Query:
    """What an item with too many spellings still requires."""
    match item:
        case (regex_syntax.SUBPATTERN, (*_, items)) | (
            regex_syntax.ATOMIC_GROUP,
            items,
        ):
            return _sequence_query(items)
        case (regex_syntax.BRANCH, (_, branches)):
            return _any_of(map(_sequence_query, branches))
        case (
            regex_syntax.MAX_REPEAT
            | regex_syntax.MIN_REPEAT
            | regex_syntax.POSSESSIVE_REPEAT,
            (least, _, items),
        ):
            return _sequence_query(list(items) * min(least, 3))
    return MATCH_ALL


def _expand_item(item: tuple) -> set[str] | None:
    """All lower-cased texts that an item matches, if they are few and ASCII."""
    match item:
        case (regex_syntax.LITERAL, code) if code < 128:
            return {chr(code).lower()}
        case (regex_syntax.RANGE, (low, high)) if high < 128:
            options = [{chr(code).lower()} for code in range(low, high + 1)]
        case (regex_syntax.IN, members):
            options = [_expand_item(member) for member in members]
        case (regex_syntax.AT | regex_syntax.ASSERT | regex_syntax.ASSERT_NOT, _):
            return {""}
        case (regex_syntax.SUBPATTERN, (*_, items)):
            options = [_expand_sequence(items)]
        case (regex_syntax.BRANCH, (_, branches)):
            options = [_expand_sequence(branch) for branch in branches]
        case (
            regex_syntax.MAX_REPEAT | regex_syntax.MIN_REPEAT,
            (least, most, items),
        ) if (
            most <= _MAX_EXPANSIONS
        ):
            options = [
                _expand_sequence(list(items) * times)
                for times in range(least, most + 1)
            ]
        case _:
            return None
    found = None if None in options else set().union(*options)
    return found if found and len(found) <= _MAX_EXPANSIONS else None


def _expand_sequence(items: Iterable[tuple]) -> set[str] | None:
    found = {""}
    for own in map(_expand_item, items):
        if own is None or len(found) * len(own) > _MAX_EXPANSIONS:
            return None
        found = {before + after for before in found for after in own}
    return found


def _literals_query(spellings: set[str]) -> Query:
    return _any_of(
        _all_of(text[start : start + 3] for start in range(len(text) - 2))
        for text in spellings
    )


def _all_of(parts: Iterable[Query]) -> Query:
    flat = frozenset().union(
        *(part.parts if isinstance(part, AllOf) else {part} for part in parts)
    )
    return next(iter(flat)) if len(flat) == 1 else AllOf(flat)


def _any_of(parts: Iterable[Query]) -> Query:
    flat = frozenset().union(
        *(part.parts if isinstance(part, AnyOf) else {part} for part in parts)
    )
    if MATCH_ALL in flat:
        return MATCH_ALL
    return next(iter(flat)) if len(flat) == 1 else AnyOf(flat)
