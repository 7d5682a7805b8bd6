"""Generate a small random archive with a high proportion of edge cases.

All data is synthetic, including the malformed lines. Keys, card numbers and timestamps are drawn
from small pools to force frequent collisions. The only case avoided is different documents tying
for the same key within a load, because deduplication could then keep any of them.
"""

from __future__ import annotations

import json
import random
from collections.abc import Callable
from datetime import date, datetime, timedelta
from pathlib import Path

from tests.support import feb, nightly_run_time, write_archive
from tillhouse.sources.landing import export_path

_CARD_NUMBERS = ["house"] * 6 + ["a", "A", " a", "", "b", "c", "d", "ｅ", "😀", "[x"]
_CARD_NUMBERS += [None, None, 7, {"n": 1}]
_MEMBER_IDS = [*map(str, range(1, 15)), "007", "c0de", "", "99999999999999999999", 3]
_RANKS = ["REGULAR", "SILVER", "GOLD", "GOLD", "PLATINUM", "gold", "GOLD ", None]

# Month ends in Tokyo, a DST gap in another time zone, the year boundary and the reporting time.
_BOUNDARY_TIMESTAMPS = [
    datetime(2026, 1, 31, 14, 59, 59),
    datetime(2026, 1, 31, 15),
    datetime(2025, 3, 8, 17, 30),
    datetime(2025, 12, 31, 15),
    datetime(2026, 2, 21, 16),
    datetime(2026, 2, 21, 16, 0, 1),
    datetime(2025, 12, 31, 15, 30, 0, 1),
]
_INVALID_TIMESTAMPS = [
    None,
    "2026-01-01T00:00:00Z",
    {"$date": "2026-02-30T00:00:00Z"},
    {"$date": 5},
]


class _DocumentGenerator:
    """Random document generator. ``dirt`` is the fraction of missing or invalid values."""

    def __init__(self, rng: random.Random, dirt: float):
        self.rng, self.dirt = rng, dirt

    def pick(self, clean_values, dirty_values=(None,)):
        return self.rng.choice(
            list(dirty_values if self.rng.random() < self.dirt else clean_values)
        )

    def time(self):
        random_ts = datetime(2025, 10, 1) + timedelta(
            days=self.rng.randrange(0, 140, self.rng.choice([1, 20])),
            minutes=self.rng.choice([0, 30, 60, 61]),
        )
        timestamp = (
            self.rng.choice(_BOUNDARY_TIMESTAMPS)
            if self.rng.random() < 1.5 * self.dirt
            else random_ts
        )
        return self.pick([{"$date": f"{timestamp.isoformat()}Z"}], _INVALID_TIMESTAMPS)

    def line(self) -> dict:
        net_amount = self.rng.randrange(1000)
        key = {
            "$binary": {"base64": self.rng.choice("kK") + str(self.rng.randrange(200))}
        }
        return {
            "_id": self.pick([key], [None, {"$oid": "1"}, {"$binary": "k1"}, "k1"]),
            "transaction_id": self.pick([0] * 20 + list(range(60))),
            "item_index": self.pick([1, 1, 2, 3]),
            "card_number": self.rng.choice(_CARD_NUMBERS),
            "store_code": self.pick([1, 1, 2, 3]),
            "register_no": self.pick(["001"], [3, True, ["x"], "x" * 1001]),
            "department_code": self.pick([1, 2, 3]),
            "category_code": self.pick([1, 2]),
            "subcategory_code": self.pick([1, 2]),
            "transaction_date": self.time(),
            "jan_code": self.pick(
                [{"$numberLong": str(min(n, 12) % 12)} for n in range(16)], [4, None]
            ),
            "product_name": self.pick(["tea", "Tea", "ﾃｨｰ", "😀"]),
            "unit_price": self.pick([100, 110, 150, "120"], [None, "n/a", 2**33]),
            "original_price": 120 if net_amount % 7 else None,
            "quantity": self.pick(
                [1, 1, 2, 3, -1], [None, 0, 2.5, -1.5, "", True, 10**20]
            ),
            "weight": self.pick([0.25, 3], ["1.5", "heavy"]),
            "discount_amount": self.pick([0, 5]),
            "points_earned": self.pick([-2, 1, 4]),
            "tax_rate": self.pick([10]),
            "amount_exclude_tax": self.pick([net_amount]),
            "amount_include_tax": net_amount * 11 // 10 + self.pick([0], [-1, 1, 2]),
            "created_at": self.time(),
            "updated_at": self.time(),
            **self.pick(
                [{}], [{"Quantity": 1}, {"coupon": [1]}, {"a.b ü": {"c": None}}]
            ),
        }

    def summary(self) -> dict:
        return {
            "_id": self.pick([f"s{n}" for n in range(150)], [None, "x" * 101]),
            "member_id": self.pick([1] * 8 + list(range(1, 18)), [None, "7"]),
            "summary_date": self.time(),
            "visit_count": self.pick([1, 2]),
            "purchase_amount": self.pick([0, 110, 220, -50]),
            "has_purchased": self.pick(
                [True, True, "true", False], [None, "unknown", 1]
            ),
            "has_returned": self.pick([True, False]),
            "created_at": self.time(),
            "updated_at": self.time(),
        }

    def member(self) -> dict:
        return {
            "_id": self.pick(_MEMBER_IDS),
            "email": self.pick(
                [f"{n}@mail.example" for n in range(3000)],
                [" É@X ", "É@x", "é@x", "", None],
            ),
            "member_name": self.pick(["Aoi", "Aoi", "Ren"]),
            "gender": self.pick(["F", "M"], [None, "not answered"]),
            "birth_year": self.pick([1957, 1984, 2026, 1907], [None, 1906, 2027]),
            "zip_code": (zip_code := self.pick(["100", "100", "200"])),
            "home_store_id": zip_code and int(zip_code[0]),
            "card_number": self.rng.choice(_CARD_NUMBERS + [None] * 40),
            "is_active": self.pick([True, False]),
            "member_rank": self.rng.choice(_RANKS),
            "registered_at": self.time(),
            "updated_at": self.time(),
        }

    def load(self, make_document: Callable[[], dict], size: int) -> list[str]:
        """Generate a load's JSON lines. Only dirty loads have duplicate keys/rows and an array."""
        docs_by_key_version = {}
        for document in (make_document() for _ in range(size)):
            key = document["_id"]
            updated_at = document["updated_at"]
            has_invalid_key = key in (
                None,
                {"$oid": "1"},
                {"$binary": "k1"},
                "k1",
                "x" * 101,
            )
            version = (
                str(updated_at)
                if self.dirt and updated_at not in _INVALID_TIMESTAMPS
                else None
            )
            docs_by_key_version[None if has_invalid_key else str(key), version] = (
                document
            )
        lines = [
            json.dumps(d, ensure_ascii=self.rng.random() < 0.5)
            for d in docs_by_key_version.values()
        ]
        return [*lines, *self.rng.sample(lines, 3), "[1]"] if self.dirt else lines


def write_edge_case_archive(output_dir: Path, seed: int) -> str:
    rng = random.Random(seed)
    dirty_gen = _DocumentGenerator(rng, dirt=0.1)

    def generate_raw_rows(
        make_document, size: int, loads: list[tuple[date, datetime]]
    ) -> list[tuple]:
        return [
            (text, *load)
            for load in loads
            for text in dirty_gen.load(make_document, size)
        ]

    nightly_loads = [
        (feb(15), nightly_run_time(15)),
        (feb(18), nightly_run_time(18)),
        (feb(17), nightly_run_time(19)),
    ]
    changes = [
        ("INSERT", nightly_loads[0]),
        ("INSERT", (feb(22), nightly_run_time(22))),
        ("DELETE", nightly_loads[1]),
    ]
    change_feed = [
        (*row, action, action == "DELETE")
        for action, load in changes
        for row in generate_raw_rows(dirty_gen.line, 40, [load])
    ]
    collection_names = ["members", "transactions", "daily_member_summary"]
    load_calls = [
        (
            call_id,
            rng.choice([*collection_names, *collection_names, "coupons", None]),
            rng.choice(["FULL", "DAILY", "DAILY", "full", None]),
            rng.choice([feb(25), feb(25), feb(26), feb(27), feb(1), None]),
            nightly_run_time(rng.choice([27, 28])),
        )
        for call_id in range(14)
    ]
    load_log = [
        (
            rng.choice([*collection_names, "Members"]),
            None,
            feb(day),
            rng.choice(["SUCCESS", "success"]),
            nightly_run_time(day),
        )
        for day in rng.choices(range(14, 19), k=20)
    ]
    return write_archive(
        output_dir,
        raw_transactions=generate_raw_rows(dirty_gen.line, 220, nightly_loads),
        raw_daily_summaries=generate_raw_rows(dirty_gen.summary, 90, nightly_loads),
        raw_members=generate_raw_rows(
            dirty_gen.member, 24, [(feb(1), nightly_run_time(1)), *nightly_loads]
        ),
        transaction_feed=change_feed,
        landing_lines=_generate_landing_lines(
            _DocumentGenerator(rng, dirt=0), dirty_gen
        ),
        load_calls=load_calls,
        load_log=load_log,
    )


def _generate_landing_lines(
    clean_gen: _DocumentGenerator, dirty_gen: _DocumentGenerator
) -> list[tuple]:
    """Generate a clean day, a day with a malformed last file, a dirty day and unexpected files."""
    files = {}
    for day, generator in ((25, clean_gen), (26, clean_gen), (27, dirty_gen)):
        files[export_path("members", feb(day))] = [
            *generator.load(generator.member, 6),
            " \t",
            "",
        ]
        files[export_path("transactions", feb(day))] = generator.load(
            generator.line, 80
        )
        files[export_path("daily_member_summary", feb(day))] = generator.load(
            generator.summary, 50
        )
    files[export_path("daily_member_summary", feb(26))] += [
        '{"_id": "cut',
        '{"_id": "a"} {}',
        "1,2",
    ]
    for unexpected_path in (
        "ym=202602/ymd=20260230/members.json.gz",
        "ym=202603/ymd=20260227/members.json.gz",
        "ym=202602/ymd=20260227/Members.json.gz",
        "ym=202602/ymd=20260227/members.json.gz.tmp",
        "ym=202602/ymd=20260227/copy of 12:30.txt",
        "ym=202602/ymd=20260227/_SUCCESS",
        "uploads/part-1",
        "read me [1] 50%+.txt",
    ):
        files[unexpected_path] = ["{}", "not JSON"]
    lines = [(path, text) for path, texts in files.items() for text in texts]
    return [(line_id, *entry) for line_id, entry in enumerate(lines)]
