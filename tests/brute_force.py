"""Brute-force reference implementations of the library's distributed computations."""

import codecs
import csv
import io
import re
from collections import Counter, defaultdict
from collections.abc import Iterable
from datetime import datetime
from decimal import Decimal
from itertools import combinations

from tillworks.schemas import CSV_HEADER, RAW_FIELDS
from tillworks.sources.csv_fields import NULL_MARKERS


def parse_csv_records(
    content: bytes, encoding: str = "utf-8"
) -> list[list[str | None]] | None:
    """Parse the data records, mapping null markers to None. Return None if the file does not start with the header."""
    text = content.removeprefix(codecs.BOM_UTF8).decode(encoding, errors="ignore")
    if next(filter(None, re.split("\r?\n", text)), None) != ",".join(CSV_HEADER):
        return None
    _, *records = filter(None, csv.reader(io.StringIO(text, newline="")))
    return [
        [None if field in NULL_MARKERS else field for field in record]
        for record in records
    ]


def cast_record(record: list[str | None]) -> dict:
    fields = dict(zip(RAW_FIELDS, record, strict=True))
    quantity = fields["quantity"] or ""
    price = fields["unit_price"] or ""
    return fields | {
        "quantity": int(quantity) if re.fullmatch("-?[0-9]{1,9}", quantity) else None,
        "unit_price": (
            Decimal(price)
            if re.fullmatch(r"-?[0-9]{1,14}(\.[0-9]{1,4})?", price)
            else None
        ),
    }


def is_malformed(record: list[str | None]) -> bool:
    if len(record) != len(RAW_FIELDS):
        return True
    fields = cast_record(record)
    return fields["quantity"] is None or (fields["unit_price"] is None) != (
        record[5] is None
    )


def is_valid_csv(content: bytes) -> bool:
    records = parse_csv_records(content)
    return records is not None and not any(map(is_malformed, records))


def parse_sale_time(text: str | None) -> datetime | None:
    match = re.fullmatch(
        "([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2})", text or ""
    )
    try:
        return match and datetime(*map(int, match.group(3, 1, 2, 4, 5)))
    except ValueError:
        return None


def build_baskets(facts: Iterable[dict]) -> list[set[int]]:
    baskets = defaultdict(set)
    for fact in facts:
        if fact["product_id"] is not None:
            baskets[fact["invoice_no"]].add(fact["product_id"])
    return list(baskets.values())


def count_pairs(
    baskets: Iterable[set[int]], min_support: int
) -> dict[tuple[int, int], int]:
    counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    return {pair: count for pair, count in counts.items() if count >= min_support}


def find_frequent_itemsets(
    baskets: list[set[int]], min_support: int
) -> dict[tuple[int, ...], int]:
    baskets_by_item = defaultdict(set)
    for basket_id, basket in enumerate(baskets):
        for item in basket:
            baskets_by_item[item].add(basket_id)
    items = sorted(
        item for item in baskets_by_item if len(baskets_by_item[item]) >= min_support
    )
    support_counts = {}
    stack = [((item,), baskets_by_item[item]) for item in items]
    while stack:
        itemset, basket_ids = stack.pop()
        for item in items[items.index(itemset[-1]) + 1 :]:
            if len(shared_ids := basket_ids & baskets_by_item[item]) >= min_support:
                support_counts[*itemset, item] = len(shared_ids)
                stack.append(((*itemset, item), shared_ids))
    return support_counts


def pagerank(
    edges: dict[tuple[int, int], int], iterations: int = 20, damping: float = 0.85
) -> list[dict]:
    weights = defaultdict(dict)
    for (src, dst), weight in edges.items():
        weights[src][dst] = weights[dst][src] = weight
    weighted_degrees = {
        node: sum(neighbours.values()) for node, neighbours in weights.items()
    }
    scores = dict.fromkeys(weights, 1 / len(weights))
    for _ in range(iterations):
        scores = {
            node: (1 - damping) / len(weights)
            + damping
            * sum(
                scores[src] * weight / weighted_degrees[src]
                for src, weight in neighbours.items()
            )
            for node, neighbours in weights.items()
        }
    return [
        {"node": node, "neighbours": len(weights[node]), "score": score}
        for node, score in scores.items()
    ]
