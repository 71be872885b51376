"""Release plans: schema migrations, pre-migration checks and related data repairs."""
