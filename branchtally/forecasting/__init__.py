"""One-week-ahead profit forecasts, bank-wide and per branch."""

# Size of the moving average window, in weeks.
BASE_WEEKS = 4
