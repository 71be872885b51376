"""Default reporting dates for queries. All are midnight UTC."""

from __future__ import annotations

from datetime import datetime, timezone

# Snapshot time of the exports, and the start of the write logs.
AS_OF = datetime(2024, 2, 1, tzinfo=timezone.utc)

# Inclusive end of the upcoming flights window, which starts at AS_OF.
UPCOMING_UNTIL = datetime(2024, 3, 1, tzinfo=timezone.utc)

# Training cutoff: earlier orders and reviews train the models, and the rest are scored.
SCORED_FROM = datetime(2023, 11, 1, tzinfo=timezone.utc)

# Start of the forecast month. The forecast is based on data before this date.
FORECAST_FROM = datetime(2024, 1, 1, tzinfo=timezone.utc)
