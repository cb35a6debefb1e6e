"""Reusable SQL fragments for the DuckDB statements of the named queries."""

# Integer invoice key of an invoice label (optional white space, optional
# case-insensitive "INV", ASCII digits, fits 64 bits), else NULL.
INVOICE_KEY = ("try_cast(nullif(regexp_extract(CAST({c} AS VARCHAR), "
               "'^\\s*(?:[Ii][Nn][Vv])?([0-9]+)\\s*$', 1), '') AS BIGINT)")

# order_time when 0 <= t < one day, else NULL.
TIME_IN_RANGE = "CASE WHEN {c} >= 0 AND {c} < 86400000000 THEN {c} END"

# Microseconds since midnight as HH:mm:ss.
HMS = ("CASE WHEN {c} IS NOT NULL THEN printf('%02d:%02d:%02d', {c} // 3600000000, "
       "({c} // 60000000) % 60, ({c} // 1000000) % 60) END")

# Transaction lines with the invoice key and the in-range time, for the dimensions.
KEYED_LINES = ("(SELECT *, " + INVOICE_KEY.format(c="invoice_number") + " AS inv_key, "
               + TIME_IN_RANGE.format(c="order_time") + " AS t_in FROM transaction_lines)")


def latest_rows(key: str, ties: str, source: str = KEYED_LINES) -> str:
    """Rows of ``source`` ranked per ``key`` by date, time, invoice key, then ``ties``; greatest first."""
    order = ", ".join(f"{c} DESC NULLS LAST" for c in
                      ["order_date", "t_in", "inv_key", *[t.strip() for t in ties.split(",")]])
    return (f"(SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY {order}) AS rn "
            f"FROM {source} WHERE {key} IS NOT NULL)")


# ---------------------------------------------------------------- JSON fields

def json_text(doc: str, field: str) -> str:
    """A JSON string field of ``doc`` as text; NULL when missing or of another type."""
    return f"CASE WHEN json_type({doc}, '$.{field}') = 'VARCHAR' THEN json_extract_string({doc}, '$.{field}') END"


def json_integer(doc: str, field: str, sql_type: str) -> str:
    """A JSON integer field of ``doc`` cast to ``sql_type``; NULL when missing, not an integer or too large."""
    return (f"CASE WHEN json_type({doc}, '$.{field}') IN ('UBIGINT', 'BIGINT') "
            f"THEN TRY_CAST(json_extract_string({doc}, '$.{field}') AS {sql_type}) END")


def json_decimal(doc: str, field: str, scale: int) -> str:
    """A JSON number field of ``doc`` as DECIMAL(18, scale); NULL when missing or not a number."""
    return (f"CASE WHEN json_type({doc}, '$.{field}') IN ('UBIGINT', 'BIGINT', 'DOUBLE') "
            f"THEN TRY_CAST(json_extract_string({doc}, '$.{field}') AS DECIMAL(18, {scale})) END")


def json_invoice_key(doc: str, field: str = "invoice_number") -> str:
    """Invoice key of a JSON field holding a label string or a number."""
    raw = (f"CASE WHEN json_type({doc}, '$.{field}') IN ('VARCHAR', 'UBIGINT', 'BIGINT', 'DOUBLE') "
           f"THEN json_extract_string({doc}, '$.{field}') END")
    return INVOICE_KEY.format(c=raw)


def json_object_or_null(text: str) -> str:
    """``text`` when it is a JSON object, else NULL."""
    return (f"CASE WHEN {text} IS NOT NULL AND json_valid({text}) "
            f"AND json_type(CASE WHEN json_valid({text}) THEN {text} END) = 'OBJECT' THEN {text} END")


def decoded_line_columns(doc: str) -> str:
    """The 14 line columns decoded from a JSON object ``doc`` as typed values."""
    cols = [
        f"{json_text(doc, 'customer_name')} AS customer_name",
        f"{json_text(doc, 'crm')} AS crm",
        f"{json_decimal(doc, 'credit_limit', 2)} AS credit_limit",
        f"{json_text(doc, 'location')} AS location",
        f"{json_invoice_key(doc)} AS invoice_number",
        f"CAST(DATE '1970-01-01' + {json_integer(doc, 'order_date', 'INTEGER')} AS DATE) AS order_date",
        f"{json_integer(doc, 'order_time', 'BIGINT')} AS order_time",
        f"{json_text(doc, 'product_name')} AS product_name",
        f"{json_text(doc, 'product_code')} AS product_code",
        f"{json_integer(doc, 'quantity', 'INTEGER')} AS quantity",
        f"{json_decimal(doc, 'weight', 3)} AS weight",
        f"{json_decimal(doc, 'total_weight', 3)} AS total_weight",
        f"{json_decimal(doc, 'price', 2)} AS price",
        f"{json_decimal(doc, 'total_price', 2)} AS total_price",
    ]
    return ",\n       ".join(cols)


# Messages of the transaction topic: position, value text and the JSON object (or NULL).
TOPIC_MESSAGES = ("(SELECT \"partition\", \"offset\", decode(value) AS v, "
                  + json_object_or_null("decode(value)") + " AS j "
                  "FROM change_messages WHERE topic = 'shopdb.public.transactions')")

# Decoded messages of the transaction topic with their reject reason (NULL when accepted).
DECODED_MESSAGES = (
    "(SELECT *, CASE WHEN v IS NULL THEN 'null value' "
    "WHEN regexp_matches(v, '^\\s*$') THEN 'empty value' "
    "WHEN j IS NULL THEN 'not a JSON object' "
    "WHEN crm IS NULL THEN 'missing crm' "
    "WHEN invoice_number IS NULL THEN 'bad invoice number' "
    "WHEN order_date IS NULL THEN 'missing order_date' "
    "WHEN product_code IS NULL THEN 'missing product_code' END AS reason "
    "FROM (SELECT \"partition\", \"offset\", v, j, " + decoded_line_columns("j") + " FROM " + TOPIC_MESSAGES + "))"
)

LINE_COLUMN_LIST = ("customer_name, crm, credit_limit, location, invoice_number, order_date, order_time, "
                    "product_name, product_code, quantity, weight, total_weight, price, total_price")

# Accepted transaction lines of the change topic, shaped like transaction_lines rows.
ACCEPTED_LINES = f"(SELECT \"partition\", \"offset\", {LINE_COLUMN_LIST} FROM {DECODED_MESSAGES} WHERE reason IS NULL)"
