"""Call-record ingestion and time-tolerant de-duplication on Spark.

Dialer exports (CSV files whose headers, date layouts and zones vary by file)
are normalised into one call-record schema, staged, reconciled against a
history table and the clean table within a time tolerance, appended to the
clean table and audited per file.  Every step is a DataFrame transformation;
the package holds no per-row Python on the hot path.
"""

from dialmerge.schemas import CLEAN_COLUMNS, STAGING_COLUMNS, MATCH_KEYS

__all__ = ["CLEAN_COLUMNS", "STAGING_COLUMNS", "MATCH_KEYS"]
