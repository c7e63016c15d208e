"""Training, persistence and scoring for models of log-transformed claim loss."""
