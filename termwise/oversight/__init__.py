"""Jobs that report on or validate the published tables of several business areas."""
