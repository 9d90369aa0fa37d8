"""Sales, ad and page analyses and models beyond the standard reports."""
