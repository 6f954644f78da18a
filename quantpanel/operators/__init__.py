"""DataFrame operators: signal construction, evaluation, portfolios and risk."""
