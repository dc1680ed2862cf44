"""Call data transformations: detail rows, indicators, summary and corrections."""
