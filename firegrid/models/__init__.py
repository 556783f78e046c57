"""Small ML models, with features built using DataFrame operations and training done in MLlib."""
