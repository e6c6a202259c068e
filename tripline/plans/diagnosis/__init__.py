"""Failure analysis: preceding events, impact and correlations between failures."""
