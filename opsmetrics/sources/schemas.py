"""Declared schemas for the source tables. Jobs never rely on schema inference."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()
AMOUNT = DecimalType(18, 2)
AMOUNT_TOTAL = DecimalType(28, 2)
HOURS = DecimalType(38, 6)


def columns(**types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


class SchemaMismatch(ValueError):
    """Raised when a table does not match its declared schema."""


def check_schema(table: str, actual: StructType) -> None:
    """Raise ``SchemaMismatch`` if a declared column is missing or has the wrong type. Extra columns are allowed."""
    actual_types = {
        field.name.lower(): field.dataType.simpleString() for field in actual
    }
    expected_types = {
        field.name: field.dataType.simpleString() for field in SOURCE_SCHEMAS[table]
    }
    mismatches = [
        f"{name} is {actual_types.get(name, 'missing')}, declared as {data_type}"
        for name, data_type in expected_types.items()
        if actual_types.get(name) != data_type
    ]
    if mismatches:
        raise SchemaMismatch(f"{table}: {'; '.join(mismatches)}")


SOURCE_SCHEMAS = {
    # Open professional charges, one row per charge and snapshot.
    "ar_history": columns(
        transaction_id=BIGINT,
        ar_history_date=TIMESTAMP_NTZ,
        data_source=INT,
        location_id=TEXT,
        department_id=TEXT,
        billing_provider_id=TEXT,
        current_payer_id=TEXT,
        service_date_age=INT,
        post_date=DATE,
        ar_amount_active=AMOUNT,
    ),
    # Charges, payments and adjustments, one row per transaction_id.
    "billing_transactions": columns(
        transaction_id=BIGINT,
        department_id=TEXT,
        date_of_service=TIMESTAMP_NTZ,
        post_date=DATE,
        units=AMOUNT,
        amount=AMOUNT,
        billing_type=TEXT,
        transaction_type=TEXT,
        status=TEXT,
        is_ct_charge=TEXT,
        is_mri_charge=TEXT,
        is_ultrasound_charge=TEXT,
        billing_provider_id=TEXT,
        payer_id=TEXT,
        procedure_id=TEXT,
    ),
    # Current state of insurance denials, one row per bdc_id. IDs have no source prefix.
    "denials_source": columns(
        bdc_id=BIGINT,
        payment_transaction_id=BIGINT,
        charge_transaction_id=BIGINT,
        charge_post_date=DATE,
        charge_service_date=DATE,
        charge_procedure_id=TEXT,
        patient_id=TEXT,
        location_id=TEXT,
        department_id=TEXT,
        billing_provider_id=TEXT,
        service_provider_id=TEXT,
        payer_id=TEXT,
        benefit_plan_id=TEXT,
        primary_diagnosis_id=TEXT,
        invoice_number=TEXT,
        reason_code_id=TEXT,
        denial_category=TEXT,
        denial_cause=TEXT,
        root_cause=TEXT,
        reason_code_group=TEXT,
        resolution_category=TEXT,
        denial_status=TEXT,
        primary_denial_flag=TEXT,
        first_denial_flag=TEXT,
        denial_post_date=DATE,
        denial_complete_date=DATE,
        days_to_close=INT,
        denied_amount=AMOUNT,
        recovery_amount=AMOUNT,
        adjustment_amount=AMOUNT,
        billed_amount=AMOUNT,
    ),
    # Crosswalk linking a provider's IDs across source systems.
    "provider_links": columns(child_provider_id=TEXT, parent_provider_id=TEXT),
    # Inclusive date ranges during which a provider belonged to a practice.
    "practice_providers": columns(
        provider_id=TEXT,
        parent_provider_id=TEXT,
        practice_id=BIGINT,
        effective_date=DATE,
        end_date=DATE,
    ),
    # Surgical and pain cases, one row per procedure.
    "visit_cases": columns(
        case_id=TEXT, location_id=TEXT, service_datetime=TIMESTAMP_NTZ, log_status=TEXT
    ),
    # Admissions, discharges, transfers and leaves of absence. Rows sharing an event_id are duplicate deliveries.
    "adt_events": columns(
        event_id=BIGINT,
        visit_id=TEXT,
        event_datetime=TIMESTAMP_NTZ,
        recorded_datetime=TIMESTAMP_NTZ,
        data_source=INT,
        event_type=INT,
        event_subtype=TEXT,
        location_id=TEXT,
        department_id=TEXT,
        room_id=TEXT,
        transfer_to=TEXT,
        transfer_from=TEXT,
    ),
    # Current state of registered visits, one row per visit_id.
    "reg_accounts": columns(
        visit_id=TEXT,
        patient_id=TEXT,
        account_number=TEXT,
        admit_datetime=TIMESTAMP_NTZ,
        loa_status=TEXT,
        accommodation_id=TEXT,
        registration_type_id=TEXT,
        discharge_location_id=TEXT,
    ),
    # End-of-day bed occupancy by visit.
    "room_census": columns(
        visit_id=TEXT, census_datetime=TIMESTAMP_NTZ, room_code=TEXT, bed=TEXT
    ),
    # Beds, one row per room_id; several can share a room_name.
    "rooms": columns(
        room_id=TEXT, room_name=TEXT, location_id=TEXT, is_licensed=INT, data_source=INT
    ),
    # Reporting calendar, one row per day, with the pay date of its pay period.
    "calendar_days": columns(
        calendar_date=DATE, first_day_of_month=DATE, pay_date=DATE
    ),
    # Small dimension and mapping tables, one row per kind and lookup_id.
    "lookups": columns(
        kind=TEXT,
        lookup_id=TEXT,
        code=TEXT,
        name=TEXT,
        practice_id=BIGINT,
        target_variable=DecimalType(9, 4),
    ),
    # Saved dashboard selections for the running total of units, one row per selection.
    "report_selections": columns(
        selection_id=BIGINT,
        grain=TEXT,
        group_by=ArrayType(TEXT),
        filters=ArrayType(columns(attribute=TEXT, value=TEXT)),
        picked_dates=ArrayType(DATE),
    ),
}

# Primary keys of the source tables that have one. Joins rely on their uniqueness to avoid fan-out.
SOURCE_KEYS = {
    "billing_transactions": ("transaction_id",),
    "denials_source": ("bdc_id",),
    "adt_events": ("event_id",),
    "reg_accounts": ("visit_id",),
    "rooms": ("room_id",),
    "calendar_days": ("calendar_date",),
    "lookups": ("kind", "lookup_id"),
}
