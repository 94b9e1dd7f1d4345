"""Missing-value tokens of the raw feeds.

Text fields of the raw feeds use these spellings for "no value".  A field
equal to one of them (exactly, case-sensitive, no trimming) is treated as
NULL when loaded.  The text 'None' is *not* a token: in the person feed it
means "no safety equipment".
"""

# Missing-value spellings, the defaults of the pandas CSV reader the feeds were
# produced for: empty text, then the common NA markers.
NA_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "n/a",
    "nan",
    "null",
)
