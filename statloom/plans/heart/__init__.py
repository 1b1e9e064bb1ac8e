"""Jobs for the heart study: prepare exams, then learn, fit and query Bayesian networks."""
