"""Daily, monthly and yearly generation reports."""
