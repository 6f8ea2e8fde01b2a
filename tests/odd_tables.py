"""Small synthetic source tables with a high rate of edge cases and data quality issues.

Values are sampled from a few choices per column to produce key collisions, timestamp ties and boundary values.
Any column can be null and any row can be duplicated, except where the sources guarantee otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta
from random import Random

# The last two sort differently by code point than by UTF-16 code unit.
PROVIDERS = [
    "5~1",
    "5~2",
    "5~3",
    "5~10",
    "1~7001",
    "5~7002",
    "5~",
    "5~1 ",
    "5~ﬁ",
    "5~😀",
]
PAYERS = ["5~501", "5~502", "", "5~é"]
PRACTICES = [1, 2, 3, 99]
VISITS = [*(f"V{number}" for number in range(1, 30)), "v1", ""]
AMOUNTS = [
    "-40.00",
    "-0.01",
    "0.00",
    "0.01",
    "10.00",
    "10.00",
    "33.33",
    "250.75",
    "9999999999999.99",
]
LOCATIONS = {
    "5~100": "ALDER OR",
    "5~101": "birch or",
    "5~102": "Cedar\nPain",
    "5~103": None,
    "5~104": "ALDER OR",
}
DEPARTMENTS = {
    "5~1": ("ALDER EMERGENCY", None),
    "5~2": ("Birch Emergency Overflow", 1),
    "5~3": ("birch endoscopy", 2),
    "5~4": ("ALDER ENDOSCOPY", 99),
    "5~5": ("Weekend emergency", None),
    "5~6": (None, None),
    "5~7": ("BIRCH CT\\MRI", None),
}
SNAPSHOTS = [
    "1900-01-01 00:00",
    "2023-11-30 00:00",
    "2024-01-31 00:00",
    "2024-02-29 00:00",
    "2024-02-29 23:45",
    "2024-03-10 02:30",
    "2024-03-31 23:59:59.997",
    "2024-04-01 00:00",
    "2024-04-30 00:00",
    "2024-05-15 23:55",
    "2024-05-31 00:00",
    "2024-06-11 23:55",
    "2024-06-12 00:00",
    "2024-06-12 23:45",
]
BILLING_DAYS = [
    "1900-01-01",
    "2022-12-31",
    "2023-01-01",
    "2023-12-31",
    "2024-01-01",
    "2024-01-02",
    "2024-02-29",
    "2024-03-15",
    "2024-03-31",
    "2024-04-01",
    "2024-04-30",
    "2024-05-31",
    "2024-06-11",
]
WARD_DAYS = [
    "2024-03-09",
    "2024-03-10",
    "2024-05-12",
    *(f"2024-06-{day:02}" for day in (7, 8, 10, 10, 11, 11, 12)),
]
# 02:30 does not exist on 2024-03-10 in time zones where daylight saving time (DST) starts that day.
TIMES = [
    "00:00",
    "00:00",
    "00:00:00.000001",
    "02:30",
    "02:30:59",
    "14:00",
    "23:59:59.997",
]
SUBTYPES = [
    "Admit",
    "ADMIT",
    "Discharge",
    "discharge",
    " Discharge",
    "Transfer In",
    "Transfer Out",
]
SUBTYPES += ["LOA Out", "loa in"]
DAYS_MISSING_FROM_CALENDAR = {date(2024, 1, 2), date(2024, 4, 30), date(2024, 6, 7)}


def generate_edge_case_records(seed: int) -> dict[str, list[dict]]:
    """Generate records for all source tables. The output is deterministic for a given seed."""
    rng = Random(seed)

    def generate_rows(
        num_rows: int, non_nullable: Sequence[str] = (), **choices: Sequence
    ) -> list[dict]:
        def sample_value(column: str):
            return (
                None
                if column not in non_nullable and rng.random() < 0.1
                else rng.choice(choices[column])
            )

        return [
            {column: sample_value(column) for column in choices}
            for _ in range(num_rows)
        ]

    def add_keys(key_column: str, keys: Sequence, rows: list[dict]) -> list[dict]:
        return [{key_column: key, **row} for key, row in zip(keys, rows)]

    def add_duplicates(rows: list[dict]) -> list[dict]:
        rows = rows + rng.choices(rows, k=len(rows) // 8)
        return rng.sample(rows, len(rows))

    locations = [*LOCATIONS, "5~unknown"]
    departments = [*DEPARTMENTS, "5~unknown"]
    billing_times = [f"{day} {time}" for day in BILLING_DAYS for time in TIMES]
    ward_times = [f"{day} {time}" for day in WARD_DAYS for time in TIMES]
    flags = ["Yes", "YES", " Yes", "No"]
    room_ids = [f"7~{number}" for number in range(12)]
    balances = generate_rows(
        700,
        non_nullable=["transaction_id", "ar_history_date"],
        transaction_id=range(1, 30),
        ar_history_date=SNAPSHOTS,
        data_source=[1, 5],
        location_id=locations[:2],
        department_id=departments,
        billing_provider_id=[*PROVIDERS, "5~unlinked"],
        current_payer_id=PAYERS,
        service_date_age=[-1, 0, 30, 31, 60, 61, 90, 91, 120, 121, 2_000_000_000],
        post_date=BILLING_DAYS,
        ar_amount_active=AMOUNTS,
    )
    transactions = generate_rows(
        600,
        department_id=departments,
        date_of_service=billing_times,
        post_date=BILLING_DAYS,
        units=["-1", "0", "0.25", "1", "2"],
        amount=AMOUNTS,
        billing_type=["HB", "hb", "PB", "pb", " PB"],
        transaction_type=["Charge", "Charge", "CHARGE", "Payment"],
        status=["Active", "Active", "active", "Voided"],
        is_ct_charge=flags,
        is_mri_charge=flags,
        is_ultrasound_charge=flags,
        billing_provider_id=[*PROVIDERS, "5~unlinked"],
        payer_id=PAYERS,
        procedure_id=["5~1", "5~2"],
    )
    denials = generate_rows(
        150,
        payment_transaction_id=[-1, 2**62],
        charge_transaction_id=range(1, 40),
        charge_post_date=BILLING_DAYS,
        charge_service_date=BILLING_DAYS,
        charge_procedure_id=["1", "2"],
        patient_id=["1", ""],
        location_id=["100", "100 ", "1"],
        department_id=["1", "100", ""],
        billing_provider_id=["1", "7002", "404"],
        service_provider_id=["1", "2"],
        payer_id=["501", "502", ""],
        benefit_plan_id=["1"],
        primary_diagnosis_id=["J10"],
        invoice_number=["007"],
        reason_code_id=["1", "2", "3", "4", "5~1", "404"],
        denial_category=["Coding", "CODING", " Coding", "Éligibilité"],
        denial_cause=["Payer"],
        root_cause=["", 'two\nlines, "quoted" é ' * 200],
        reason_code_group=["CO"],
        resolution_category=["Paid"],
        denial_status=["Open", "Completed"],
        primary_denial_flag=["Y", "N"],
        first_denial_flag=["Y", "y", "N", " N"],
        denial_post_date=BILLING_DAYS,
        denial_complete_date=[*BILLING_DAYS, None],
        days_to_close=[-1, 0, 1, 31],
        denied_amount=AMOUNTS,
        recovery_amount=AMOUNTS,
        adjustment_amount=AMOUNTS,
        billed_amount=AMOUNTS,
    )
    practice_providers = generate_rows(
        60,
        non_nullable=["provider_id"],
        provider_id=PROVIDERS[3:7],
        parent_provider_id=PROVIDERS,
        practice_id=PRACTICES,
        effective_date=BILLING_DAYS,
        end_date=[*BILLING_DAYS[4:], "2099-12-31", "9999-12-31"],
    )
    cases = generate_rows(
        200,
        case_id=["5~1", "5~2", "5~3"],
        location_id=locations,
        service_datetime=billing_times,
        log_status=["Posted", "POSTED", " Posted", "Voided"],
    )
    events = generate_rows(
        500,
        visit_id=VISITS,
        event_datetime=ward_times,
        recorded_datetime=ward_times,
        data_source=[7, 7, 7, 5],
        event_type=[1, 2, 3, 3],
        event_subtype=SUBTYPES,
        location_id=locations[:3],
        department_id=departments,
        room_id=[*room_ids[:6], "7~unknown"],
        transfer_to=departments,
        transfer_from=departments,
    )
    accounts = generate_rows(
        26,
        patient_id=["P1", "P2", "P3", "p1"],
        account_number=["A1", "A2"],
        admit_datetime=ward_times,
        loa_status=["Y", "y", "N", " Y"],
        accommodation_id=["1", "2", "404"],
        registration_type_id=["1", "2", "404"],
        discharge_location_id=["5~100", "5~200", "5~300", "5~400"],
    )
    rooms = generate_rows(
        len(room_ids),
        non_nullable=["room_name"],
        room_name=["A|1", "A|2", "B|1", "B|2", "C|1", "A|", "|", "a|1", "never|used"],
        location_id=locations[:2],
        is_licensed=[0, 1, 1],
        data_source=[7, 7, 7, 7, 5],
    )
    room_census = generate_rows(
        130,
        visit_id=VISITS,
        census_datetime=ward_times,
        room_code=["A", "B", "C", ""],
        bed=["1", "2", ""],
    )
    provider_links = generate_rows(
        16,
        non_nullable=["child_provider_id"],
        child_provider_id=PROVIDERS,
        parent_provider_id=PROVIDERS,
    )
    return {
        "ar_history": add_duplicates(balances),
        "billing_transactions": add_keys(
            "transaction_id", range(3, 1000), transactions
        ),
        "denials_source": add_keys("bdc_id", range(-70_000, 10**7, 1_000), denials),
        "provider_links": add_duplicates(provider_links),
        "practice_providers": add_duplicates(practice_providers),
        "visit_cases": add_duplicates(cases),
        "adt_events": add_duplicates(add_keys("event_id", range(1000), events)),
        "reg_accounts": add_keys("visit_id", rng.sample(VISITS, len(VISITS)), accounts),
        "room_census": add_duplicates(room_census),
        "rooms": add_keys("room_id", room_ids, rooms),
        "calendar_days": [
            day
            for day in calendar_records()
            if day["calendar_date"] not in DAYS_MISSING_FROM_CALENDAR
        ],
        "lookups": _lookup_records(),
        "report_selections": _selection_records(),
    }


def calendar_records(
    start_date: date = date(2022, 12, 20), end_date: date = date(2024, 8, 20)
) -> list[dict]:
    """Build a calendar of two-week pay periods paid on their last day; the one ending 2024-03-23 has no pay date."""
    records = []
    for day in (
        start_date + timedelta(days=offset)
        for offset in range((end_date - start_date).days + 1)
    ):
        period_end = day + timedelta(days=(date(2024, 6, 15) - day).days % 14)
        pay_date = period_end if period_end != date(2024, 3, 23) else None
        records.append(
            {
                "calendar_date": day,
                "first_day_of_month": day.replace(day=1),
                "pay_date": pay_date,
            }
        )
    return records


def _selection_records() -> list[dict]:
    dates = [
        date(2024, 3, 15),
        None,
        date(1900, 1, 1),
        date(2024, 1, 1),
        date(2024, 8, 1),
        date(2024, 3, 15),
    ]
    payer_filters = [
        ("payer_id", "5~501"),
        ("payer_id", None),
        ("payer_id", "5~É"),
        ("region", "north"),
        (None, None),
    ]
    rows = [
        ("all", None, None, None),
        ("pay_date", ["department_name"], [("status", "ACTIVE")], None),
        ("month", ["payer_id", "region", None, "payer_id"], payer_filters, dates),
        (
            None,
            ["status", "practice_name"],
            [("department_name", "alder emergency"), ("practice_name", None)],
            dates,
        ),
        ("year", [], [("billing_type", "nothing has this")], None),
        ("quarter", ["billing_provider_id"], [], []),
    ]
    return [
        {
            "selection_id": selection_id,
            "grain": grain,
            "group_by": group_by,
            "filters": filters,
            "picked_dates": picked_dates,
        }
        for selection_id, (grain, group_by, filters, picked_dates) in enumerate(rows)
    ]


def _lookup_records() -> list[dict]:
    # Rule "10" sorts before rule "9". A matching rule can still yield a null label.
    rules = {
        "10": ("%alder%", "North"),
        "9": ("%_ OR", "Theatre"),
        "a": ("cedar_pain", None),
        "b": (None, "Never"),
    }
    rules |= {"c": ("%ct\\m%", "Scanner"), "d": ("birch%", "north")}
    activities = [
        "surgical",
        "recovery",
        "sterile",
        "transfer",
        "emergency",
        "gastro",
        "ct",
        "mri",
        "ultrasound",
    ]
    lookups_by_kind = {
        "location": {key: {"name": name} for key, name in LOCATIONS.items()},
        "department": {
            key: {"name": name, "practice_id": practice}
            for key, (name, practice) in DEPARTMENTS.items()
        },
        "practice": {
            "a": {"practice_id": 1},
            "b": {"practice_id": 1},
            "c": {"practice_id": 3},
            "d": {},
        },
        "accommodation": {"1": {"name": "Ward"}, "2": {}},
        "registration_type": {"1": {"name": "Inpatient"}, "2": {"name": "Inpatient"}},
        "reason": {
            "1": {"code": "CO16", "name": "Incomplete"},
            "2": {"code": "CO16"},
            "3": {},
            "4": {"code": "co16"},
        },
        "labor_target": {
            "North": {"target_variable": "4.6001"},
            "Scanner": {"target_variable": "0.9"},
            "Theatre": {},
        },
        **{
            f"label_{activity}": {
                key: {"code": pattern, "name": label}
                for key, (pattern, label) in rules.items()
            }
            for activity in activities
        },
    }
    return [
        {"kind": kind, "lookup_id": key, **row}
        for kind, rows in lookups_by_kind.items()
        for key, row in rows.items()
    ]
