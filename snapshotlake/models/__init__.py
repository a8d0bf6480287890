"""Statistical and machine learning models of audiences and votes."""
