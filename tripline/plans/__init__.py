"""Query plans: reports over clean trips and the load pipeline."""
