"""Writing results: labelled outputs and keyed, replayable count tables."""
