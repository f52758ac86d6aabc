"""Business rules shared across jobs."""

from datetime import date, timedelta

# Default reporting dates. Jobs never read the system clock, so past reports are reproducible.
AS_OF = date(2025, 6, 30)
LEDGER_AS_OF = date(2001, 6, 30)

# Length in days of the lookback window that defines "recent", ending on the reporting date.
WINDOW_DAYS = 90

# Statuses of unshipped and partially shipped orders.
OPEN_STATUSES = ("O", "P")

# The ages in days at which an open order moves to the next aging bucket.
AGING_EDGES = (30, 60, 90)

# Outcomes of a contact attempt in which the customer answered.
REACHED_OUTCOMES = ("declined", "callback", "accepted")

# Shop event types that count as touches for purchase attribution.
TOUCH_TYPES = ("view", "click")

# Maximum delay between event time and arrival time for a feed record to count as on time.
MAX_DELAY = timedelta(hours=2)
