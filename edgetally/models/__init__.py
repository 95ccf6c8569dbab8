"""ML and statistical traffic models. Predictive models are evaluated on held-out days."""
