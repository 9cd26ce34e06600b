"""Operators that prepare large text corpora for language-model training.

Each module holds one operator as a function from DataFrames to a DataFrame;
``reelsight.llm.queries`` applies them to whole tables of a folder.  Operators
read only the columns they name, so other columns, whatever they are called,
never disturb them.
"""
