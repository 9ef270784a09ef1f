"""DuckDB SQL fragments shared by the ``*_sql`` modules.

Limits and formulas are hardcoded rather than imported from the library, so the SQL serves as an
independent check on the queries.
"""

from __future__ import annotations

from collections.abc import Iterable

NUMERIC_COLUMNS = ("square_feet", "bedrooms", "bathrooms", "age", "price")
HOME_COLUMNS = ("square_feet", "bedrooms", "bathrooms", "age", "location", "price")
FEATURE_COLUMNS = (
    *NUMERIC_COLUMNS[:4],
    "sqft_per_room",
    "total_rooms",
    "bed_bath_ratio",
    "is_new",
)
HOME_SELECT_LIST = ", ".join(HOME_COLUMNS)

LIMITS = {
    "square_feet": (500, 5000),
    "bedrooms": (1, 10),
    "bathrooms": (0.5, 6),
    "age": (0, 200),
    "price": (50000, 2000000),
}
KNOWN_LOCATION = "location in ('Downtown', 'Suburbs', 'Rural')"

SIZE_CATEGORY = """case when square_feet >= 0 and square_feet < 1500 then 'Small'
    when square_feet >= 1500 and square_feet < 2500 then 'Medium'
    when square_feet >= 2500 and square_feet < 3500 then 'Large'
    when square_feet >= 3500 and square_feet < 5000 then 'XL' end"""
AGE_CATEGORY = """case when age > 0 and age <= 50
    then ['New', 'Recent', 'Mature', 'Old', 'VeryOld'][ceil(age / 10)::int] end"""
AGE_BAND = """case when age > 0 and age <= 50
    then ['0-10', '11-20', '21-30', '31-40', '41-50'][ceil(age / 10)::int] end"""


def expand_template(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Substitute each name for ``@`` in the template and join the results."""
    return separator.join(template.replace("@", name) for name in names)


def nullify_non_finite_sql(table: str) -> str:
    """Build a subquery that replaces NaN and infinite values with null."""
    replacements = expand_template(
        "case when isfinite(@) then @ end as @", ("bathrooms", "age", "price")
    )
    return f"(select * replace ({replacements}) from {table})"


def unpivot_sql(
    table: str, keys: str = "", columns: Iterable[str] = NUMERIC_COLUMNS
) -> str:
    """Build a subquery that unpivots numeric columns into ``column_name`` and ``value``."""
    select = f"select {keys} '@' as column_name, @::double as value from {table}"
    return f"({expand_template(select, columns, ' union all ')})"


def outlier_filter_ctes(source: str, columns: Iterable[str]) -> str:
    """Build ``bounds_<column>`` and ``after_<column>`` CTEs that drop IQR outliers sequentially."""
    ctes = []
    for name in columns:
        ctes.append(f"""bounds_{name} as (
                select quantile_cont({name}::double, 0.25) as q1,
                    quantile_cont({name}::double, 0.75) as q3,
                    q1 - 3 * (q3 - q1) as lower_bound, q3 + 3 * (q3 - q1) as upper_bound,
                    count(*) as rows_in
                from {source}),
            after_{name} as materialized (
                select s.* from {source} s, bounds_{name}
                where {name} between lower_bound and upper_bound)""")
        source = f"after_{name}"
    return ", ".join(ctes)


CLEANING_CTES = f"""
    medians as (select {expand_template("median(@::double) as median_@", NUMERIC_COLUMNS)} from {nullify_non_finite_sql("homes")}),
    filled as materialized (
        select h.* replace ({expand_template("coalesce(@::double, median_@) as @", NUMERIC_COLUMNS)})
        from {nullify_non_finite_sql("homes")} h, medians),
    {outlier_filter_ctes("filled", NUMERIC_COLUMNS)},
    cleaned as (select home_id, {HOME_SELECT_LIST} from after_price)"""


def add_features_sql(table: str) -> str:
    """Build a subquery that adds the derived model features and a ``scorable`` flag."""
    return f"""(
        select *, bedrooms + bathrooms as total_rooms,
            square_feet / nullif(bedrooms + bathrooms, 0) as sqft_per_room,
            bedrooms / nullif(bathrooms, 0) as bed_bath_ratio,
            case when age <= 10 then 1 else 0 end as is_new,
            coalesce({expand_template("isfinite(@::double)", FEATURE_COLUMNS, " and ")} and {KNOWN_LOCATION}, false)
                as scorable
        from {table})"""


LINEAR_PRICE = f"""intercept + {expand_template("w_@ * @", FEATURE_COLUMNS, " + ")}
    + w_location_rural * (location = 'Rural')::int
    + w_location_suburbs * (location = 'Suburbs')::int"""


def predict_price_sql(table: str) -> str:
    """Build a subquery that adds the latest saved model's ``model_id`` and ``predicted_price``."""
    return f"""(
        select f.*, model_id, case when scorable then {LINEAR_PRICE} end as predicted_price
        from {add_features_sql(table)} f,
            (select * from saved_models order by saved_at desc, model_id desc limit 1))"""


CURRENT_LISTINGS = f"""(
    select * from {nullify_non_finite_sql("listings")}
    qualify not withdrawn and row_number() over (
        partition by listing_id order by updated_at desc, revision_id desc) = 1)"""

VALUATION_ERRORS = """(
    select *, actual - predicted as residual, abs(actual - predicted) as abs_error,
        abs(actual - predicted) / nullif(actual, 0) * 100 as pct_error
    from valuations where isfinite(actual) and isfinite(predicted))"""

HOMES_WITH_PRICE_PER_SQFT = """(
    select *, price / square_feet as price_per_sqft
    from homes where isfinite(price) and square_feet <> 0)"""

ROW_VIOLATIONS = {
    **{f"below:{name}": f"{name} < {low}" for name, (low, _) in LIMITS.items()},
    **{
        f"above:{n}": f"{n} > {high} and not isnan({n})"
        for n, (_, high) in LIMITS.items()
    },
    "domain:location": f"not {KNOWN_LOCATION}",
}


def matching_names_sql(conditions: dict[str, str]) -> str:
    cases = ", ".join(
        f"case when {cond} then '{name}' end" for name, cond in conditions.items()
    )
    return f"list_sort(list_distinct([{cases}]))"


def validate_listings_sql(keys: str) -> str:
    violations = {name: f"bool_or({cond})" for name, cond in ROW_VIOLATIONS.items()}
    for name in HOME_COLUMNS:
        is_missing = f"{name} is null" + (
            f" or isnan({name})" if name in NUMERIC_COLUMNS else ""
        )
        violations[f"nulls:{name}"] = f"20 * count(*) filter ({is_missing}) > count(*)"
    return f"""
        select *, len(errors) = 0 as is_valid
        from (select {keys}, count(*) as n_rows, {matching_names_sql(violations)} as errors
            from listings group by all)"""


SUMMARY_STATS = """avg(value) as mean, stddev_samp(value) as std, min(value) as min_value,
    quantile_cont(value, 0.25) as q1, median(value) as median, quantile_cont(value, 0.75) as q3,
    max(value) as max_value"""

REGRESSION_METRICS = """count(actual) as n_rows, sqrt(avg((actual - predicted) ** 2)) as rmse,
    avg(abs(actual - predicted)) as mae,
    case when min(actual) < max(actual)
        then 1 - avg((actual - predicted) ** 2) / var_pop(actual) end as r2"""


def correlations_sql(table: str, pairs: Iterable[tuple[str, str]]) -> str:
    selects = (f"""select '{a}' as column_a, '{b}' as column_b, count(*) as n_rows,
            case when min({a}) < max({a}) and min({b}) < max({b}) then corr({a}, {b}) end
                as correlation
        from {table} where {a} is not null and {b} is not null""" for a, b in pairs)
    return f"({' union all '.join(selects)})"


def boxes(table: str, keys: str, value: str) -> str:
    return f"""
        with points as (select {keys}, {value} as value from {table} where location is not null),
        quartiles as (
            select {keys}, quantile_cont(value, 0.25) as q1, median(value) as median,
                quantile_cont(value, 0.75) as q3
            from points group by all),
        whiskers as (
            select {keys}, q1, median, q3,
                least(q1, min(value) filter (value >= q1 - 1.5 * (q3 - q1))) as whisker_low,
                greatest(q3, max(value) filter (value <= q3 + 1.5 * (q3 - q1))) as whisker_high
            from points join quartiles using ({keys}) group by {keys}, q1, median, q3)
        select {keys}, count(*) as n_rows, q1, median, q3, whisker_low, whisker_high,
            count(*) filter (value < whisker_low) as n_low_fliers,
            count(*) filter (value > whisker_high) as n_high_fliers
        from points join whiskers using ({keys}) group by all"""


def histograms_sql(table: str, keys: str, bins: int, marker_columns: str) -> str:
    return f"""
        with points as (select * from {table} where value is not null),
        extents as (
            select {keys}, case when min(value) = max(value) then 0.5 else 0 end as margin,
                min(value) - margin as lo, max(value) + margin as hi,
                avg(value) as mean, median(value) as median
            from points group by {keys}),
        counts as (
            select {keys}, least(floor({bins} * (value - lo) / (hi - lo)), {bins} - 1) as bin_no,
                count(*) as n
            from points join extents using ({keys}) group by all)
        select {keys}, bin_no::int as bin_no, lo + bin_no * (hi - lo) / {bins} as bin_low,
            lo + (bin_no + 1) * (hi - lo) / {bins} as bin_high, coalesce(n, 0) as n_values,
            {marker_columns}
        from (select *, unnest(range({bins})) as bin_no from extents)
        left join counts using ({keys}, bin_no)"""


FILE_CELLS_CTES = f"""
    split_lines as (
        select file_id, line_no, list_transform(
            regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
            lambda cell: case when starts_with(cell, '"')
                then replace(substr(cell, 2, length(cell) - 2), '""', '"') else cell end) as cells
        from home_file_lines
        where line_text <> '' and regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+')),
    headers as (select file_id, cells as names from split_lines where line_no = 1),
    header_columns as (
        select file_id, column_name, min(place)::int as column_no
        from (select file_id, unnest(names) as column_name, generate_subscripts(names, 1) as place
            from headers)
        group by all),
    data_lines as (
        select file_id, line_no, cells from split_lines join headers using (file_id)
        where line_no > 1 and len(cells) <= len(names)),
    file_cells as (
        select file_id, line_no, column_name,
            case when cells[column_no] not in ('', 'NA', 'NaN') then cells[column_no] end as text,
            regexp_full_match(text, '-?[0-9]+') as is_integer,
            regexp_full_match(text, '-?[0-9]+([.][0-9]+)?') as is_decimal,
            case when is_integer then try_cast(text as bigint) end as as_int,
            case when is_decimal then try_cast(text as double) end as as_float
        from data_lines join header_columns using (file_id)),
    expected as (
        select file_id, unnest([{expand_template("'@'", HOME_COLUMNS)}]) as column_name,
            unnest(['int', 'int', 'float', 'float', 'str', 'float']) as declared_type
        from (select distinct file_id from home_file_lines))"""
