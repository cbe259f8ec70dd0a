"""Generate a small e-commerce dataset of edge cases. All values are synthetic.

The data is skewed: one user and one product each account for a third of the rows. Timestamps fall
on a coarse grid with millisecond jitter, so exact ties and rows on a time boundary are common. The
time range crosses midnight, and the tables contain nulls, duplicates and malformed text.
"""

import json
import math
import random
from datetime import UTC, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

START_MS = 1_767_224_400_000
GRID_MS = 15_000
GRID_POINTS = 200
DELAYS_MS = [0, 1, 1999, 2000, 120_000, 120_001, -120_000, -120_001, START_MS // 2]

USERS = ["", " ", "a}b{", "app:1:meta", "顧客", "Ünal", *(f"u{i}" for i in range(18))]
PRODUCTS = [
    "",
    "p 1 ",
    "P2",
    "ｚ",
    "😀",
    'q"\\',
    "x" * 1200,
    *(f"p{i}" for i in range(90)),
]
CATEGORIES = [
    None,
    "",
    "toys",
    "Toys",
    "café",
    "tools",
    "pets",
    "bath",
    "food",
    "art",
    "golf",
]
EVENT_TYPES = [
    *["view"] * 9,
    "search",
    "search",
    "cart",
    "cart",
    "cart",
    "purchase",
    "CART",
    "",
    None,
]
TITLES = [None, "", "  ", "\t", "None", "Pen|Ink", "a\nb", "Kettle ", "Lampe é 😀"]
PRICES = [None, 0.0, -1.0, 30.0, 12.5, 0.1, 1234.56, 0.0005, 25_000_000.5]

_ENTRY_FIELDS = {
    "product_id": pa.utf8(),
    "title": pa.utf8(),
    "price": pa.float64(),
    "score": pa.float64(),
}
_SCHEMAS = {
    "rec_updates": pa.schema(
        {
            "update_id": pa.int64(),
            "user_id": pa.utf8(),
            "recs": pa.list_(pa.struct(_ENTRY_FIELDS)),
            "updated_ms": pa.float64(),
        }
    )
}


def write_edge_case_tables(output_dir, seed=7):
    rng = random.Random(seed)
    clicks = _clicks(rng)
    ranks, meta = _generate_store_tables(rng)
    tables = {
        "shop_events": pa.Table.from_pylist(clicks),
        "topic_messages": _generate_messages(rng, clicks),
        "product_catalog": _catalog(rng),
        "product_vectors": _generate_embeddings(rng),
        "affinity_state": _generate_saved_state(rng),
        "rec_updates": _generate_updates(rng),
        "serving_ranks": ranks,
        "serving_meta": meta,
        "page_requests": _generate_requests(rng),
        "latency_samples": _generate_latencies(rng),
        "events": _generate_site_events(rng),
        "part": _generate_parts(rng),
    }
    for name, table in tables.items():
        shuffled = table.take(rng.sample(range(len(table)), len(table)))
        pq.write_table(shuffled, output_dir / f"{name}.parquet")


def _random_time_ms(rng):
    return (
        START_MS
        + GRID_MS * rng.randrange(GRID_POINTS)
        + rng.choice([0, 0, 0, 1, -1, 2000])
    )


def _to_timestamp(epoch_ms, micros=0):
    return datetime.fromtimestamp(0, UTC) + timedelta(
        milliseconds=epoch_ms, microseconds=micros
    )


def _random_user(rng, nullable=True):
    rand = rng.random()
    if rand < 0.35:
        return "guest"
    return (
        None if nullable and rand < 0.38 else USERS[int(len(USERS) * rng.random() ** 2)]
    )


def _random_product(rng):
    rand = rng.random()
    return "p0" if rand < 0.33 else None if rand < 0.37 else rng.choice(PRODUCTS)


def _random_listing(rng):
    return rng.choice(TITLES), rng.choice(PRICES)


def _make_table_with_duplicates(rng, rows, table_name=None):
    duplicates = rng.sample(rows, len(rows) // 10) + [rows[0]] * 60
    return pa.Table.from_pylist(rows + duplicates, _SCHEMAS.get(table_name))


def _clicks(rng):
    def make_click(user_id, product_id, received_ms):
        event_ts = _to_timestamp(
            received_ms - rng.choice(DELAYS_MS), rng.choice([0, 999])
        )
        return {
            "user_id": user_id,
            "event_type": rng.choice(EVENT_TYPES),
            "category": rng.choice(CATEGORIES),
            "product_id": product_id,
            "event_ts": event_ts if rng.random() < 0.9 else None,
            "received_ms": received_ms,
        }

    last_ms = START_MS + GRID_MS * (GRID_POINTS - 1)
    rows = [
        make_click(_random_user(rng), _random_product(rng), _random_time_ms(rng))
        for _ in range(1100)
    ]
    for burst_ms in (START_MS + 600_000, last_ms - 60_000):
        rows += [
            make_click("crawler", rng.choice(PRODUCTS), burst_ms) for _ in range(110)
        ]
    rows += [
        make_click("guest", product, last_ms - 40 * i)
        for i, product in enumerate(PRODUCTS)
    ]
    rows += [
        make_click(f"twin{i % 3}", f"p{i // 3}", _random_time_ms(rng)) for i in range(9)
    ]
    rows.append(make_click("window-shopper", None, START_MS))
    for event in rng.sample(rows, 40):
        for _ in range(rng.randint(1, 3)):
            redelivered_ms = event["received_ms"] + rng.choice(
                [0, 59_999, 60_000, 60_001]
            )
            event = {**event, "received_ms": min(redelivered_ms, last_ms)}
            rows.append(event)
    rows.append({**dict.fromkeys(rows[0]), "received_ms": last_ms + GRID_MS})
    rng.shuffle(rows)
    return [{"receipt_id": 3 * i - 50, **row} for i, row in enumerate(rows)]


def _generate_messages(rng, clicks):
    corrupted = [
        None,
        b"",
        b"null",
        b"{}",
        b"7",
        b'[{"user_id":"u1","product_id":"p1"}]',
        b'{"user_id":"u1","product_id":"p1"',
        b'{"user_id":"u1","product_id":"p1"} trailing',
        b'{"user_id":"u1"},{"user_id":"u2"}',
        b"{'user_id':'u1'}",
        b'{"user_id":"u\xff","product_id":"p1"}',
        b'{"USER_ID":"u1","product_id":"p1"}',
        b' {\n"user_id" : 7, "product_id":true, "category":[1, "a"], "event_ts":{"a": 1}}\n',
        b'{"context":{"user_id":"inner"},"user_id":"\\u00dcnal","product_id":"\\ud83d\\ude00"}',
    ]
    rows = []
    for i, click in enumerate(clicks):
        fields = {
            name: click[name]
            for name in ("user_id", "event_type", "category", "product_id")
        }
        value = json.dumps(fields, ensure_ascii=i % 2 == 0).encode()
        rows.append(
            {
                "partition_no": rng.choice([0, 0, 1, 2, 5]),
                "msg_offset": (click["received_ms"] - START_MS) // 90_000 * 10_000
                + 2 * i,
                "arrived_at": _to_timestamp(click["received_ms"]),
                "msg_key": (
                    None if click["user_id"] is None else click["user_id"].encode()
                ),
                "msg_value": corrupted[i % len(corrupted)] if i < 42 else value,
            }
        )
    return pa.Table.from_pylist(rows)


def _catalog(rng):
    product_ids = [
        *PRODUCTS[:1],
        *PRODUCTS[3:6],
        *PRODUCTS[7:-8],
        "P 1",
        "never-clicked",
    ]
    return pa.Table.from_pylist(
        [
            {
                "product_id": product_id,
                "title": rng.choice(TITLES),
                "category": "toys" if rng.random() < 0.3 else rng.choice(CATEGORIES),
                "price": rng.choice(PRICES),
                "catalog_pos": rng.randrange(40),
            }
            for product_id in product_ids
        ]
    )


def _generate_embeddings(rng):
    invalid = [
        None,
        [0.0] * 16,
        [1.0] * 8,
        [1.0] * 17,
        [math.nan] * 16,
        [None, *[1.0] * 15],
    ]
    vectors = [[rng.gauss(0, 1) for _ in range(16)] for _ in PRODUCTS[:-14]]
    vectors += [vectors[10], vectors[10], [math.inf] * 16, *invalid]
    embedding = pa.array(vectors, pa.list_(pa.float32()))
    return pa.table({"product_id": PRODUCTS[: len(vectors)], "embedding": embedding})


def _generate_saved_state(rng):
    def make_payload(size):
        times_ms = [
            START_MS - 90_000,
            START_MS - 210_000,
            START_MS - 30_017,
            START_MS + 900_000,
        ]
        scores = [
            0.05,
            0.049,
            1.0,
            2.0,
            0.0,
            -1.0,
            3,
            700.25,
            rng.random(),
            9 * rng.random(),
        ]
        products = rng.sample(PRODUCTS, size)
        return json.dumps(
            {p: [rng.choice(scores), rng.choice(times_ms)] for p in products}
        )

    corrupted = [
        None,
        "{}",
        "[]",
        '{"p1": [1.0',
        '{"p1": [1.0]}',
        '{"p1": [1, 2, 3]}',
        "{} {}",
    ]
    corrupted += ['{"p1": ["1", 2]}', '{"p1": null}', '{"p1": [1, 2], "p2": [null, 2]}']
    user_ids = ["guest", "crawler", "sleeper", *USERS]
    payloads = [make_payload(size) for size in (95, 80, 3)]
    payloads += [
        make_payload(rng.randint(1, 14)) for _ in USERS[len(corrupted) :]
    ] + corrupted
    expiries = [
        rng.choice([None, *[START_MS - 88_000.0] * 3, START_MS + 7.0]) for _ in user_ids
    ]
    return pa.table({"user_id": user_ids, "payload": payloads, "expiry_ms": expiries})


def _generate_updates(rng):
    rows, products_by_user = [], {}
    for i, updated_ms in enumerate(sorted(_random_time_ms(rng) for _ in range(900))):
        user_id = _random_user(rng, nullable=False)
        rand = rng.random()
        products = products_by_user.get(user_id, [])
        if rand < 0.12:
            products = rng.sample(
                PRODUCTS[:14] + PRODUCTS[-2:], rng.choice([0, 0, 1, 4, 10, 10])
            )
        elif rand < 0.17:
            products = rng.sample(products, len(products))
        products_by_user[user_id] = products
        scores = sorted(
            (rng.choice([0.05, 1.0, 2.3456, 8.0]) for _ in products), reverse=True
        )
        recs = [
            (product, *_random_listing(rng), score)
            for product, score in zip(products, scores)
        ]
        written_ms = float(updated_ms + rng.choice([0, 0, 0, 5000, 10_000]))
        rows.append(
            {
                "update_id": i ^ 3,
                "user_id": user_id,
                "recs": recs,
                "updated_ms": written_ms,
            }
        )
    return _make_table_with_duplicates(rng, rows, "rec_updates")


def _generate_store_tables(rng):
    values = [
        "Pen|Ink|4.25",
        "None|None",
        "|30.0",
        "bare",
        "a|",
        "a|1e3",
        "a|-2",
        "a|1.",
    ]
    values += ["a\n|7\n", "Kettle |12.5", "none|0.1", "a|٣"]
    expiries = [None, START_MS - 1, START_MS, START_MS + 30_000, START_MS + 1_800_000]
    ranks, meta = [], []
    for user_id in ["guest", "stored-only", *USERS[:-2]]:
        key = f"recs:{{{user_id}}}"
        expires_ms = rng.choice(expiries)
        meta_expires_ms = expires_ms if rng.random() < 0.7 else rng.choice(expiries)
        sample_rates = [rng.choice([1, 1, 1, 0.8, 0]) for _ in range(2)]
        for product_id in rng.sample(
            PRODUCTS, 70 if user_id == "guest" else rng.randint(1, 11)
        ):
            if rng.random() < sample_rates[0]:
                ranks.append(
                    (key, product_id, rng.choice([0.5, 1.0, 2.25]), expires_ms)
                )
            if rng.random() < sample_rates[1]:
                meta.append(
                    (f"{key}:meta", product_id, rng.choice(values), meta_expires_ms)
                )
    return (
        pa.table(
            list(zip(*rows)), names=["store_key", "product_id", value_col, "expires_ms"]
        )
        for rows, value_col in ((ranks, "score"), (meta, "packed"))
    )


def _generate_requests(rng):
    rows = [
        {
            "request_id": 7 * i - 100,
            "user_id": rng.choice([_random_user(rng)] * 8 + ["stranger", "crawler"]),
            "requested_ms": _random_time_ms(rng),
            "surface": rng.choice([None, "landing", "detail"]),
            "category": rng.choice([*CATEGORIES, "unlisted"]),
        }
        for i in range(500)
    ]
    return _make_table_with_duplicates(rng, rows)


def _generate_latencies(rng):
    def random_latency():
        typical_values = [rng.expovariate(0.02)] * 20
        return rng.choice([None, math.nan, math.inf, -1.0, 0.0, 5.0, *typical_values])

    rows = [
        {
            "sample_id": i,
            "measured_at": _to_timestamp(_random_time_ms(rng)),
            "offered_rate": rng.choice([1000, 1000, 8000]),
            "stage": (
                "broken" if i < 3 else rng.choice(["scoring", "scoring", "page_read"])
            ),
            "partition_no": i % 4,
            "latency_ms": None if i < 3 else random_latency(),
        }
        for i in range(700, -1, -1)
    ]
    table = _make_table_with_duplicates(rng, rows)
    return table.set_column(2, "offered_rate", table["offered_rate"].cast(pa.int32()))


def _generate_site_events(rng):
    edge_case_props = [
        None,
        "{}",
        '{"k": 3',
        '{"k": null}',
        '{"k": "07"}',
        '[{"k": 1}]',
        '{"K": 1}',
    ]
    rows = [
        {
            "event_id": i // 2,
            "ts": rng.choice(
                [None, *[datetime(2026, 3, 1) + timedelta(9 * rng.random())] * 30]
            ),
            "user_id": rng.choice([None, 1, 1, 1, 2, 3, 4]),
            "event_type": rng.choice(
                [None, "view", "click", "signup", "purchase", "cart"]
            ),
            "props": rng.choice(
                [*edge_case_props, *[json.dumps({"k": rng.randrange(25)})] * 40]
            ),
        }
        for i in range(300)
    ]
    return _make_table_with_duplicates(rng, rows)


def _generate_parts(rng):
    rows = [(key, rng.choice(TITLES), "small", rng.choice(PRICES)) for key in range(20)]
    return pa.table(
        list(zip(*rows)), names=["p_partkey", "p_name", "p_type", "p_retailprice"]
    )
