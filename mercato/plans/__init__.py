"""Analytical plans: the star and funnel models and the business questions."""
