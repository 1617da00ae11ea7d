"""Generic DataFrame operators and fitted transformers, independent of the giveaway domain."""
