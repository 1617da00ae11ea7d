"""Jobs that reshape and evaluate the logged scores of previous model runs."""
