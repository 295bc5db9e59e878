"""Builders for small test landing folders. All rows are synthetic, and some are intentionally malformed."""

import json
import random
from collections.abc import Iterable
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from basketry.defaults import TRACED_ITEM_KEY
from basketry.sources.exports import HEADER

_TEXT = pa.string()
_MONEY = pa.decimal128(12, 2)
_TIME = pa.timestamp("us")
_ORDER = {
    "purchase_key": _TEXT,
    "time_order_received_utc": _TEXT,
    "customer_key": _TEXT,
}
_FEES = {"service_fee": _MONEY, "courier_base_fee": _MONEY}
_BASKET = {
    "total_basket_value": _MONEY,
    "item_basket_description": _TEXT,
    "landed_at": _TIME,
}

COLUMNS = {
    "purchase_logs_raw": {
        **_ORDER,
        "delivery_distance_line_meters": pa.int64(),
        **_FEES,
        **_BASKET,
    },
    "item_logs_raw": {
        "log_item_id": _TEXT,
        "item_key": _TEXT,
        "time_log_created_utc": _TEXT,
        "payload_json": _TEXT,
        "landed_at": _TIME,
    },
    "promos_raw": {
        "item_key": _TEXT,
        "promo_start_date": pa.date32(),
        "promo_end_date": pa.date32(),
        "promo_type": _TEXT,
        "discount_in_percentage": _TEXT,
        "landed_at": _TIME,
    },
    "purchase_updates_raw": {**_ORDER, **_FEES, "courier_tip": _MONEY, **_BASKET},
    "order_file_lines": {"file_name": _TEXT, "line_no": pa.int64(), "line_text": _TEXT},
}

# Landing timestamps before and after the first of two replayed loads.
EARLY = datetime(2023, 9, 1)
LATE = datetime(2023, 11, 1)


def write_rows(path: Path, table: str, rows: Iterable[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), pa.schema(COLUMNS[table])), path)


def write_shop(
    folder: Path, orders=(), logs=(), promos=(), updates=(), file_lines=()
) -> str:
    for table, rows in zip(COLUMNS, (orders, logs, promos, updates, file_lines)):
        write_rows(folder / f"{table}.parquet", table, rows)
    return str(folder)


def order(
    key, timestamp, lines=(), customer="ann", total="10.00", landed=EARLY, **overrides
) -> dict:
    """Build an order or order update row. `lines` is either (item, count) pairs or the raw basket string."""
    is_raw = lines is None or isinstance(lines, str)
    return {
        "purchase_key": key,
        "time_order_received_utc": timestamp and str(timestamp),
        "customer_key": customer,
        "delivery_distance_line_meters": 1000,
        "service_fee": Decimal("1.00"),
        "courier_base_fee": Decimal("3.00"),
        "total_basket_value": total and Decimal(total),
        "item_basket_description": (
            lines if is_raw else json.dumps([_basket_item(*line) for line in lines])
        ),
        "landed_at": landed,
        **overrides,
    }


def item_log(
    item,
    timestamp,
    price,
    category="Crisps",
    name=None,
    log_id="e",
    landed=EARLY,
    **overrides,
) -> dict:
    payload = {
        "brand_name": "Acme",
        "item_category": category,
        "name": [
            {"lang": "de", "value": "Ding"},
            {"lang": "en", "value": name or item},
        ],
        "price_attributes": [{"product_base_price": price, "vat_rate_in_percent": 19}],
        "weight_in_grams": 100,
        **overrides,
    }
    return {
        "log_item_id": log_id,
        "item_key": item,
        "time_log_created_utc": timestamp and str(timestamp),
        "payload_json": json.dumps(payload),
        "landed_at": landed,
    }


def promo(item, start, end, discount="10", promo_type="offer", landed=EARLY) -> dict:
    return {
        "item_key": item,
        "promo_start_date": start and date.fromisoformat(str(start)),
        "promo_end_date": end and date.fromisoformat(str(end)),
        "promo_type": promo_type,
        "discount_in_percentage": discount,
        "landed_at": landed,
    }


def _basket_item(item, count) -> dict:
    return {"item_key": item, "item_count": count}


class EdgeCaseShop:
    """Random data generator with frequent ties, duplicates, late arrivals, extreme values and unusual keys."""

    ITEMS = (
        TRACED_ITEM_KEY,
        "a",
        "A",
        "a ",
        "a,b",
        " b",
        "b",
        "",
        "it's",
        "é",
        "é",
        "～",
        "\U0001f36b",
        "7",
    )
    CUSTOMERS = (
        None,
        "",
        "guest",
        "guest",
        "guest",
        "Guest",
        *(f"c{n}" for n in range(90)),
    )
    BAD_TIMES = (
        None,
        "",
        "2023-02-30 10:00:00",
        "2023-05-01 24:00:00",
        " 2023-05-01 10:00:00",
        "2023-05-01T10:00:00",
    )
    # The first two fall in the DST gaps of New York and Berlin, respectively.
    RARE_TIMES = (
        "2023-03-12 02:30:00",
        "2023-03-26 02:30:00 Z",
        "1500-01-01 00:00:00",
        "1969-12-31 23:59:59.5 UTC",
    )
    BAD_BASKETS = (
        None,
        "",
        "[]",
        '[{"item_key": "a", "item_count": 1}, {"item_key": "b"',
        '[{"item_key": "a", "item_count": 1}]]',
        '{"item_key": "a", "item_count": 1}',
        '[3, null, [], {"item_key": {"a": 1}, "item_count": 1}, {"item_key": 7, "item_count": "2", "note": [1]}]',
    )

    def __init__(self, seed: int):
        self._random = random.Random(seed)
        self._pick = self._random.choice

    def write(self, folder: Path) -> str:
        return write_shop(
            folder,
            orders=self._repeated([self._order(f"o{n}") for n in range(500)]),
            logs=self._repeated([self._log() for _ in range(300)]),
            promos=self._repeated([self._promo() for _ in range(70)]),
            updates=self._repeated([self._update() for _ in range(80)]),
            file_lines=[
                {"file_name": name, "line_no": n + 1, "line_text": self._file_line()}
                for name in ("a.csv", "_b.csv", "in/c d+%.csv", "")
                for n in range(40)
            ],
        )

    def _mostly(self, default, *edge_cases):
        return self._pick(edge_cases) if self._random.random() < 0.15 else default

    def _repeated(self, rows: list[dict]) -> list[dict]:
        rows = rows + self._random.choices(rows, k=len(rows) // 5)
        self._random.shuffle(rows)
        return rows

    def _moment(self) -> datetime:
        """Sample a timestamp from a coarse grid so that orders, prices and promotions often coincide."""
        day = datetime(2022, 12, 5) + timedelta(days=10 * self._random.randrange(41))
        return day + timedelta(
            microseconds=self._pick([0, 0, 0, -1, 1, 43_200_000_000])
        )

    def _time_and_landing(self) -> tuple[str | None, datetime]:
        event_time = self._moment()
        raw_time = self._mostly(
            f"{event_time}{self._pick(['', ' Z', ' UTC'])}",
            *self.BAD_TIMES,
            *self.RARE_TIMES,
        )
        return raw_time, event_time + timedelta(
            hours=self._pick([1, 1, 1, 48, 49, 1500])
        )

    def _order(self, key: str) -> dict:
        timestamp, landed_at = self._time_and_landing()
        lines = [
            (
                self._mostly(self._pick(self.ITEMS), None, "unlisted", "x, y"),
                self._mostly(
                    self._pick([1, 1, 2, "3", -1]),
                    0,
                    None,
                    "two",
                    1.5,
                    2.0,
                    " 1",
                    999_999_999,
                    10**9,
                ),
            )
            for _ in range(self._pick([1, 2, 3, 5, 12]))
        ]
        return order(
            key,
            timestamp,
            self._mostly(lines, *self.BAD_BASKETS),
            self._pick(self.CUSTOMERS),
            self._mostly(
                f"{self._random.uniform(0, 30):.2f}",
                None,
                "0.00",
                "-5.00",
                "9999999999.99",
            ),
            landed_at,
            delivery_distance_line_meters=self._mostly(
                self._random.randrange(9000), None, -1, 2**62
            ),
            service_fee=self._mostly(Decimal("0.79"), None, Decimal("-0.01")),
        )

    def _update(self) -> dict:
        update = self._order(f"o{self._random.randrange(480, 520)}")
        return {
            **update,
            "courier_tip": self._pick([None, Decimal("1.50")]),
            "landed_at": self._pick([EARLY, LATE]),
        }

    def _log(self) -> dict:
        timestamp, landed_at = self._time_and_landing()
        row = item_log(
            self._mostly(self._pick(self.ITEMS), None, TRACED_ITEM_KEY),
            timestamp,
            self._mostly(
                self._pick([1.99, 2.5, "30", 2.675, 0, -1.5, None]),
                "0.004",
                "1,99",
                999999999.99,
                [1],
            ),
            self._pick(
                ["Crisps", "crisps", "Dips", "Nuts, Seeds", "", None, {"id": 1}]
            ),
            self._pick(["Thing", "Other", None]),
            f"e{self._random.randrange(40)}",
            landed_at,
            brand_name=self._mostly("Acme", None, "unknown_brand", ["Acme"]),
            weight_in_grams=self._mostly(100, "80", 12.5, None),
            time_item_created_in_source_utc=self._mostly(
                "2020-01-01 00:00:00 Z", *self.BAD_TIMES
            ),
        )
        payload = row["payload_json"]
        return {
            **row,
            "payload_json": self._mostly(
                payload, None, payload[:-9], f"[{payload}]", '{"name": "plain"}'
            ),
        }

    def _promo(self) -> dict:
        start = self._moment().date()
        return promo(
            self._mostly(self._pick(self.ITEMS[:7]), None, "unlisted"),
            self._mostly(start, None, date(2001, 1, 1)),
            self._mostly(
                start + timedelta(self._pick([-10, 0, 1, 10, 30, 60])),
                None,
                date(2099, 12, 31),
            ),
            self._mostly(
                self._pick(["10", "10", "15", "33"]),
                None,
                "ten",
                "0",
                "100",
                "150",
                "-5",
            ),
            self._pick(["offer", " OFFER\t", " ÉTÉ ", None]),
            datetime.combine(start, datetime.min.time())
            + timedelta(self._pick([-20, 70])),
        )

    def _file_line(self) -> str | None:
        fields = [
            self._mostly(
                "2023-05-01 10:00:00 Z", '"2023-05-01 10:00:00"', "", "yesterday"
            ),
            self._mostly(f"f{self._random.randrange(5)}", "", '""', '"f,""1"""', 'f"1'),
            self._mostly("ann", "", " ann "),
            self._mostly("1200", "", "1200 m", "-0"),
            self._mostly("1.005", "", '"1,50"', "1.", "1.01"),
            "3",
            self._mostly("9.90", "", "-2.345", "1e3"),
            self._mostly('"[{""item_key"":""a""}]"', "", '"[cut off', "[],extra"),
        ]
        return self._mostly(
            ",".join(fields), None, "", " ", HEADER, ",".join(fields[:7])
        )
