"""Account entity resolution: company hierarchies and duplicate sign-ups."""
