"""Web shop customer journey analysis and traffic source attribution."""
