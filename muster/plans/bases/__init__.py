"""Record bases: each state's own tables of volunteers, places, reports and quizzes, captured as JSON."""
