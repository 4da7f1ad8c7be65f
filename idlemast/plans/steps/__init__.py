"""Individual report steps, exposed as jobs for auditing and debugging the report's figures."""
