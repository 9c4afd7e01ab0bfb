"""Cuckoo filters: small tables of fingerprints that can also forget.

A filter is a list of tables of one size, each with four 16-bit places a
bucket.  An item has two buckets; a full one sends an earlier item to its
other bucket.  What finds no place after many moves goes to one more table.
All functions take whole arrays of keys, as unsigned 64-bit hashes.
"""

from __future__ import annotations

import numpy as np

PLACES = 4
MOST_MOVES = 200
MIX = np.uint64(0x9E3779B97F4A7C15)


def table_for(items: int) -> np.ndarray:
    """An empty table that is at most half full with so many items."""
    return np.zeros((1 << max(4, (items // 2).bit_length()), PLACES), np.uint16)


def _marks(keys: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    mixed = keys * MIX
    mark = (mixed >> np.uint64(48)).astype(np.uint16)
    return np.maximum(mark, 1), (mixed & np.uint64(buckets - 1)).astype(np.int64)


def _other(mark: np.ndarray, at: np.ndarray, buckets: int) -> np.ndarray:
    return at ^ ((mark.astype(np.int64) * 0x5BD1E995) & (buckets - 1))


def _place(table: np.ndarray, mark: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Put all items that fit into their buckets; return the others."""
    order = np.argsort(at, kind="stable")
    mark, at = mark[order], at[order]
    _, first, size = np.unique(at, return_index=True, return_counts=True)
    rank = np.arange(len(at)) - np.repeat(first, size)
    free = table[at] == 0
    fits = rank < free.sum(1)
    place = np.argmax(free & (np.cumsum(free, 1) == rank[:, None] + 1), 1)
    table[at[fits], place[fits]] = mark[fits]
    return mark[~fits], at[~fits]


def add(tables: list[np.ndarray], keys: np.ndarray) -> None:
    """Add keys; a key added twice is held twice."""
    buckets = len(tables[0])
    mark, at = _marks(keys, buckets)
    pick = np.random.default_rng(len(keys))
    i = len(tables) - 1
    while True:
        mark, at = _place(tables[i], mark, at)
        for _ in range(MOST_MOVES):
            if not len(at):
                return
            mark, at = _place(tables[i], mark, _other(mark, at, buckets))
            # One item a bucket takes an earlier one's place.
            full, who = np.unique(at, return_index=True)
            place = pick.integers(0, PLACES, len(full))
            mark[who], tables[i][full, place] = tables[i][full, place], mark[who]
        tables.append(np.zeros_like(tables[0]))
        i += 1


def remove(tables: list[np.ndarray], keys: np.ndarray) -> None:
    """Remove one copy of each key; all of them must have been added."""
    buckets = len(tables[0])
    mark, at = _marks(keys, buckets)
    for table in tables:
        for _ in range(2):
            at = _other(mark, at, buckets)
            while len(at):
                held = table[at] == mark[:, None]
                # Equal marks of one bucket are taken out one by one.
                _, who = np.unique(at * 65536 + mark, return_index=True)
                who = who[held[who].any(1)]
                if not len(who):
                    break
                table[at[who], np.argmax(held[who], 1)] = 0
                mark, at = np.delete(mark, who), np.delete(at, who)


def may_hold(tables: list[np.ndarray], keys: np.ndarray) -> np.ndarray:
    """False where a key is surely not held."""
    buckets = len(tables[0])
    mark, at = _marks(keys, buckets)
    other = _other(mark, at, buckets)
    found = np.zeros(len(keys), bool)
    for table in tables:
        found |= ((table[at] == mark[:, None]) | (table[other] == mark[:, None])).any(1)
    return found
