"""Generate small random tables of edge cases: nulls, duplicates, ties, malformed and unusual text.

All names, addresses and malformed strings are synthetic test data.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

TEXTS = [
    None,
    "",
    "  ",
    "\t",
    "NULL",
    "plain",
    "it's",
    'say "hi"',
    "both ' and \"",
    "back\\slash $1",
    "%%traveler.email%%",
    "two\nlines\r\n",
    "é é",
    "\U0001f3dd ～",
    "  ​",
    "long " * 2500,
]
LOCALES = ["en_US", "en_US", "en_us", "EN_US", "fr_CA", "fr-CA", "en_US ", "", None]
SCOPES = [(1, 0)] * 6 + [(1, 7), (1, 7), (2, 0), (None, 0), (1, None)]
IDS = [1, 1, 1, 3, 12, 23, None]
TIERS = ["pebble", "pebble", "Pebble", "zenith", None]
PRICES = [None, Decimal("1.50"), Decimal("1.50"), Decimal("200.00"), Decimal("-0.05")]
# Timestamps around the Pacific DST transitions and around 21:00 Pacific.
TIMESTAMPS = [
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 3, 10, 4, 59, 59, 999999),
    datetime(2024, 3, 10, 5),
    datetime(2024, 3, 10, 10),
    datetime(2024, 11, 3, 8, 30),
    datetime(2024, 11, 3, 9, 30, 0, 120000),
]

VALID_DEFINITIONS = [
    ("tbl|hotel_content.hotel_id;hotel_content.locale", "%%hotel_content.hotel_name%%"),
    (
        "tbl|hotel_content.hotel_id;hotel_content.locale",
        "%%h.price%%%%h.Price%% 100%% off",
    ),
    (
        "tbl|hotel_content.HOTEL_ID;traveler.locale.raw|x.y",
        "%%h.stars%% %%h.valid_until%%",
    ),
    (
        "tbl|hotel_content.hotel_id",
        "Hi %%traveler.First_Name%%,\n%%h.headline.raw%% %%h.%%",
    ),
    (
        "|hotel_content.stars;h.;h.refundable",
        "%%h.updated_at%% %%h.locale%% %%h.refundable%%",
    ),
    ("tbl|hotel_content.locale##hotel_id", "%%h.image_url##row_id%% %%traveler%%"),
    (
        "tbl|destination_content.origin_id;d.destination_id",
        "%%d.title%% %%traveler.queued_at%%",
    ),
    ("tbl|destination_content.locale;d.locale", "%%d.lead_fare%%%"),
    ("tbl|config_loyalty.tier", "%%c.bonus_rate%% %%c.terms%% %%traveler.locale%%"),
    ("tbl|config_loyalty.", "%%c.terms%%"),
    ("tbl|config_loyalty.tier", "%%traveler.nickname%% %%traveler.points%%"),
    ("literal", "%%nodot%% %%%% %%a\nb.c%%"),
    ("literal", None),
    (None, ""),
    (None, "%%hotel_content.hotel_name%%"),
]
MALFORMED_DEFINITIONS = [
    ("tbl|hotel_content.hotel_id;", "%%h.price%%"),
    ("tbl|.hotel_id", "%%h.price%%"),
    ("tbl|hotel_content.hotel_id", None),
    ("tbl|hotel_content.hotel_id", "%%price%%"),
    (
        "tbl|hotel_content.hotel_id;hotel_content.locale",
        " %%h.hotel_name%% %%h.príce%%",
    ),
    ("tbl|hotel_content.hotel_idlocale", "  %%h.hotel_name%%"),
    ("tbl|config_loyalty.teir", "%%c.teir%% %%c. terms%% %%c.terms\n%%"),
    ("tbl|Hotel_Content.hotel_id", "%%h.price%%"),
    ("tbl|rail_copy.line_id", "%%r.name%%"),
]


def generate_edge_case_tables(seed):
    """Return a list of row dictionaries for each input table, keyed by table name."""
    rng = random.Random(seed)
    run_ids = list(range(1, 61))
    return {
        "run_requests": [_random_request(rng, run_id) for run_id in run_ids[:-2]],
        "run_flags": [
            dict(run_id=run_id, flag=rng.choice(["0", "0", "0", "1", "01", " 1", None]))
            for run_id in run_ids[2:] + rng.sample(run_ids[2:], 8)
        ],
        "var_defs": [
            row for run_id in run_ids for row in _random_definitions(rng, run_id)
        ],
        "var_defs_backup": [
            row for run_id in run_ids[::2] for row in _random_definitions(rng, run_id)
        ],
        "process_config": [
            dict(id=3, process_name="second", locale="en_US", brand="Brand House"),
            dict(id=2, process_name=None, locale="en_US", brand="Brand House"),
            dict(id=1, process_name="outlet", locale="de_DE", brand="Brand House "),
            dict(id=4, process_name="canada", locale="fr_CA", brand="Brand House"),
            dict(id=5, process_name="retired", locale=None, brand="Brand House"),
        ],
        "table_routes": [
            dict(
                route_id=route_id,
                env_type=env_type,
                table_name=table,
                server_name=server,
            )
            for route_id, (env_type, table, server) in enumerate(
                [
                    ("prod", "hotel_content", "CONTENT_LINK"),
                    ("prod", "hotel_content", None),
                    ("prod", "destination_content", "CONTENT_LINK"),
                    ("prod", "rail_copy", "content_link"),
                    ("prod", None, "CONTENT_LINK"),
                    ("test", "hotel_content", "CONTENT_LINK"),
                    ("test", "config_loyalty", "CONTENT_LINK"),
                ]
            )
        ],
        "hotel_content": [
            _random_hotel(rng, row_id) for row_id in rng.sample(range(150), 120)
        ],
        "destination_content": [
            _random_destination(rng, row_id) for row_id in range(150)
        ],
        "config_loyalty": [_random_tier(rng, row_id) for row_id in range(12)],
        "hotel_changes": _with_duplicates(
            rng, [_random_change(rng, i) for i in range(120)]
        ),
        "travelers": _with_duplicates(
            rng, [_random_traveler(rng, i) for i in range(300)]
        ),
        "audit_log": [_random_audit_row(rng, log_id) for log_id in range(400)],
    }


def _biased_choice(rng, common_values, *rare_values):
    return rng.choice(rare_values) if rng.random() < 0.08 else rng.choice(common_values)


def _with_duplicates(rng, rows):
    rows = rows + rng.choices(rows, k=len(rows) // 4)
    return rng.sample(rows, len(rows))


def _random_request(rng, run_id):
    return dict(
        run_id=run_id,
        submitted_at=rng.choice(TIMESTAMPS),
        locale_name=_biased_choice(
            rng, ["en_us", "fr_ca_x/ü =%"], None, "enus", "de_de", "en_"
        ),
        job_type=_biased_choice(rng, ["prod", "prod", "prod", "test"], None, "PROD"),
        env_type=_biased_choice(rng, ["prod", "prod", "prod", "test"], None, "stage"),
        cpgn_type=_biased_choice(rng, ["marketing", "loyalty"], None),
        run_date=_biased_choice(
            rng, ["2024-02-29", "2024-02-29", "2023-02-29"], None, "2024-3-7"
        ),
        test_type=_biased_choice(rng, ["MANUAL", "AUTOTEST", "BACKUP"], None, "backup"),
        campaign_id=rng.choice([None, 1]),
        email_address=rng.choice([None, "proof@qa.invalid"]),
    )


def _random_definitions(rng, run_id):
    scope = rng.choice([*SCOPES, (9, 9)])
    for _ in range(rng.randrange(10)):
        source, template = _biased_choice(
            rng, VALID_DEFINITIONS, *MALFORMED_DEFINITIONS
        )
        tpid, eapid = _biased_choice(rng, [scope], *SCOPES)
        row = dict(
            run_id=run_id,
            campaign_id=rng.choice([1, 2]),
            module_id=rng.choice([9, 9, 10, 11]),
            var_position=rng.choice([1, 2]),
            var_source=source,
            var_structure=template,
            tpid=tpid,
            eapid=eapid,
        )
        yield from [row] * rng.choice([1, 1, 2])


def _random_content_row(rng, row_id):
    tpid, eapid = rng.choice(SCOPES)
    return dict(
        row_id=row_id,
        tpid=tpid,
        eapid=eapid,
        brand=rng.choice(["HOUSE", "HOUSE", "house", None]),
        locale=rng.choice(LOCALES),
        updated_at=rng.choice(TIMESTAMPS) + timedelta(days=rng.choice([0, 0, -40, 3])),
    )


def _random_hotel(rng, row_id):
    text_columns = ("hotel_name", "headline", "description", "image_url")
    return _random_content_row(rng, row_id) | dict(
        {name: rng.choice(TEXTS) for name in text_columns},
        hotel_id=rng.choice(IDS),
        destination_id=rng.choice(IDS),
        price=rng.choice(PRICES),
        stars=rng.choice([None, 3, 5]),
        refundable=rng.choice([None, True, False]),
        valid_until=rng.choice(
            [None, date(2024, 3, 9), date(2024, 3, 10), date(2024, 10, 1)]
        ),
    )


def _random_destination(rng, row_id):
    return _random_content_row(rng, row_id) | dict(
        destination_id=rng.choice([*IDS, 4, 5, 6]),
        origin_id=rng.choice(IDS),
        parent_id=rng.choice([*IDS, 4, 5, 6, 99]),
        title=rng.choice(TEXTS),
        hero_url=rng.choice([None, None, None, None, "", f"image-{row_id}"]),
        lead_fare=rng.choice(PRICES),
    )


def _random_tier(rng, row_id):
    return _random_content_row(rng, row_id) | dict(
        tier=rng.choice(TIERS), bonus_rate=Decimal("1.10"), terms=rng.choice(TEXTS)
    )


def _random_change(rng, change_id):
    row = _random_hotel(rng, rng.randrange(170))
    op = _biased_choice(rng, ["upsert", "delete"], None, "UPSERT")
    if op == "delete":
        row = {name: row[name] for name in ("row_id", "tpid", "eapid")}
    offset = timedelta(
        minutes=15 * rng.randrange(120), microseconds=rng.choice([0, 0, 1])
    )
    return row | dict(
        change_id=change_id, op=op, updated_at=datetime(2025, 3, 8, 12) + offset
    )


def _random_traveler(rng, recipient_id):
    return dict(
        recipient_id=recipient_id,
        run_id=rng.choice([10, rng.randrange(64), rng.randrange(64)]),
        campaign_id=_biased_choice(rng, [1, 2], None, 3),
        queued_at=rng.choice(TIMESTAMPS),
        first_name=rng.choice(TEXTS),
        locale=rng.choice(LOCALES),
        tier=rng.choice(TIERS),
        points=rng.choice([None, 0, 1200]),
        hotel_id=rng.choice([*IDS, 77]),
        destination_id=rng.choice(IDS),
        origin_id=rng.choice(IDS),
    )


def _random_audit_row(rng, log_id):
    attempt_id = rng.randrange(110)
    statuses = ["started", "complete", "ended"] * 3 + ["step_failed", "run_failed"]
    status = rng.choice(statuses)
    start = datetime(2023, 3, 11, 22) + timedelta(
        hours=attempt_id // 3, days=attempt_id // 80 * 30
    )
    duration_seconds = rng.choice([0, 0.0015, 1, 1800, 1800.001, 7200, -3000, 200_000])
    other_logs = ("central_log", "details_log_lts", "central_log_backup", "Details_log")
    messages = [
        None,
        " ",
        "missing_table: a#b#a",
        "missing_column: #a\n# B",
        "missing_table:a",
    ]
    return dict(
        log_id=log_id,
        attempt_id=attempt_id,
        log_table=_biased_choice(rng, ["details_log"], *other_logs),
        source_id=_biased_choice(rng, [2 + attempt_id % 2 * 3], 4, 99),
        is_complete=int(not status.endswith("failed")),
        status=status,
        start_date=start,
        end_date=start + timedelta(seconds=duration_seconds),
        error_message=rng.choice(messages),
        row_counts=0,
    )
