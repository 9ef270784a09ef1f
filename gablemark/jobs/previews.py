"""DataFrame previews for logging."""

from __future__ import annotations

import logging

import pandas as pd
from pyspark.sql import DataFrame

log = logging.getLogger(__name__)


def log_preview(title: str, df: DataFrame, n_rows: int) -> None:
    """Log the first ``n_rows`` rows as a text table."""
    preview_pdf = pd.DataFrame(df.take(n_rows), columns=df.columns)
    log.info("%s:\n%s", title, preview_pdf.to_string(index=False, max_colwidth=60))
