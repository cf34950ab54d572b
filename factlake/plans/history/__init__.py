"""Historical fundamentals: company versions, restatements, quarters and growth streaks."""
