"""Schemas for the input tables and cleaned datasets.

Monetary columns are decimals because the scorecard compares amounts exactly at band boundaries.
Counters arrive as doubles, sometimes fractional or negative, and are cast to integers in cleaning.
"""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DATE = DateType()
TIME = TimestampType()
COUNTER = DoubleType()
MONEY = DecimalType(18, 2)
MONEY_TOTAL = DecimalType(28, 2)
SCORE = DecimalType(10, 4)
WIDE_SCORE = DecimalType(18, 4)
WEIGHT = DecimalType(3, 2)


def schema_of(**types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


LOAN_EXTRACT = schema_of(
    id=TEXT,
    loan_amnt=MONEY,
    funded_amnt=MONEY,
    term=TEXT,
    int_rate=MONEY,
    installment=MONEY,
    grade=TEXT,
    sub_grade=TEXT,
    emp_title=TEXT,
    emp_length=TEXT,
    home_ownership=TEXT,
    annual_inc=MONEY,
    verification_status=TEXT,
    issue_d=TEXT,
    loan_status=TEXT,
    description=TEXT,
    purpose=TEXT,
    title=TEXT,
    zip_code=TEXT,
    addr_state=TEXT,
    delinq_2yrs=COUNTER,
    inq_last_6mths=COUNTER,
    mths_since_last_delinq=COUNTER,
    mths_since_last_record=COUNTER,
    pub_rec=COUNTER,
    total_pymnt=MONEY,
    total_rec_prncp=MONEY,
    total_rec_int=MONEY,
    total_rec_late_fee=MONEY,
    last_pymnt_d=TEXT,
    last_pymnt_amnt=MONEY,
    next_pymnt_d=TEXT,
    application_type=TEXT,
    annual_inc_joint=MONEY,
    verification_status_joint=TEXT,
    delinq_amnt=MONEY,
    pub_rec_bankruptcies=COUNTER,
    tot_hi_cred_lim=MONEY,
)


def _get_extract_types(*names: str) -> dict[str, DataType]:
    return {name: LOAN_EXTRACT[name].dataType for name in names}


EXTRACT_LINES = schema_of(line_id=LONG, file_name=TEXT, line_no=LONG, line=TEXT)

RAW_CUSTOMERS = schema_of(
    member_id=TEXT,
    **_get_extract_types(
        "emp_title",
        "emp_length",
        "home_ownership",
        "annual_inc",
        "addr_state",
        "zip_code",
    ),
    country=TEXT,
    **_get_extract_types(
        "grade",
        "sub_grade",
        "verification_status",
        "tot_hi_cred_lim",
        "application_type",
        "annual_inc_joint",
        "verification_status_joint",
    ),
)

RAW_LOANS = schema_of(
    loan_id=TEXT,
    member_id=TEXT,
    **_get_extract_types(
        "loan_amnt",
        "funded_amnt",
        "term",
        "int_rate",
        "installment",
        "issue_d",
        "loan_status",
        "purpose",
        "title",
    ),
)

PAYMENT_COLUMNS = (
    "total_rec_prncp",
    "total_rec_int",
    "total_rec_late_fee",
    "total_pymnt",
    "last_pymnt_amnt",
    "last_pymnt_d",
    "next_pymnt_d",
)

RAW_REPAYMENTS = schema_of(loan_id=TEXT, **_get_extract_types(*PAYMENT_COLUMNS))

RAW_DEFAULTERS = schema_of(
    member_id=TEXT,
    **_get_extract_types(
        "delinq_2yrs",
        "delinq_amnt",
        "pub_rec",
        "pub_rec_bankruptcies",
        "inq_last_6mths",
        "total_rec_late_fee",
        "mths_since_last_delinq",
        "mths_since_last_record",
    ),
)

REPAYMENT_UPDATES = schema_of(
    update_id=LONG,
    loan_id=TEXT,
    is_deleted=BooleanType(),
    **_get_extract_types("loan_status", *PAYMENT_COLUMNS),
    updated_at=TIME,
    received_at=TIME,
)

CREDIT_COLUMNS = (
    "delinq_2yrs",
    "delinq_amnt",
    "pub_rec",
    "pub_rec_bankruptcies",
    "inq_last_6mths",
    "mths_since_last_delinq",
    "mths_since_last_record",
)

CREDIT_UPDATES = schema_of(
    report_id=LONG,
    member_id=TEXT,
    **_get_extract_types(*CREDIT_COLUMNS),
    reported_at=TIME,
    received_at=TIME,
)

EXCLUSION_LISTS = schema_of(member_id=TEXT, list_name=TEXT)

BUREAU_SCORES = schema_of(
    score_id=LONG, member_id=TEXT, credit_score=INT, scored_at=TIME
)

SCORECARDS = schema_of(
    scorecard=TEXT,
    unacceptable_pts=INT,
    very_bad_pts=INT,
    bad_pts=INT,
    good_pts=INT,
    very_good_pts=INT,
    excellent_pts=INT,
    cutoff_e=INT,
    cutoff_d=INT,
    cutoff_c=INT,
    cutoff_b=INT,
    cutoff_a=INT,
    payment_weight=WEIGHT,
    default_weight=WEIGHT,
    financial_weight=WEIGHT,
)

ENTITIES = {
    "customers": RAW_CUSTOMERS,
    "loans": RAW_LOANS,
    "repayments": RAW_REPAYMENTS,
    "defaulters": RAW_DEFAULTERS,
}

INPUT_TABLES = {
    "loan_extract": LOAN_EXTRACT,
    "extract_lines": EXTRACT_LINES,
    **{f"raw_{entity}": schema for entity, schema in ENTITIES.items()},
    "repayment_updates": REPAYMENT_UPDATES,
    "credit_updates": CREDIT_UPDATES,
    "exclusion_lists": EXCLUSION_LISTS,
    "scorecards": SCORECARDS,
    "bureau_scores": BUREAU_SCORES,
}

CLEANED_SCHEMAS = {
    "customers": schema_of(
        member_id=TEXT,
        emp_title=TEXT,
        emp_length=INT,
        home_ownership=TEXT,
        annual_income=MONEY,
        address_state=TEXT,
        address_zipcode=TEXT,
        address_country=TEXT,
        grade=TEXT,
        sub_grade=TEXT,
        verification_status=TEXT,
        total_high_credit_limit=MONEY,
        application_type=TEXT,
        joint_annual_income=MONEY,
        verification_status_joint=TEXT,
        ingest_date=TIME,
    ),
    "loans": schema_of(
        loan_id=TEXT,
        member_id=TEXT,
        loan_amount=MONEY,
        funded_amount=MONEY,
        loan_term_years=INT,
        interest_rate=MONEY,
        monthly_installment=MONEY,
        issue_date=TEXT,
        loan_status=TEXT,
        loan_purpose=TEXT,
        loan_title=TEXT,
        ingest_date=TIME,
    ),
    "repayments": schema_of(
        loan_id=TEXT,
        total_principal_received=MONEY,
        total_interest_received=MONEY,
        total_late_fee_received=MONEY,
        total_payment_received=MONEY,
        last_payment_amount=MONEY,
        last_payment_date=TEXT,
        next_payment_date=TEXT,
        ingest_date=TIME,
    ),
    "delinquencies": schema_of(
        member_id=TEXT, delinq_2yrs=INT, delinq_amnt=MONEY, mths_since_last_delinq=INT
    ),
    "record_members": schema_of(member_id=TEXT),
    "record_details": schema_of(
        member_id=TEXT, pub_rec=INT, pub_rec_bankruptcies=INT, inq_last_6mths=INT
    ),
}
