"""Statistical models of the daily series and of each respondent's fuel mix."""
