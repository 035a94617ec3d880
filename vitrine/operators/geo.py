"""Geographic jobs: zip points, warehouse distances, nearest site, radius search, shipping fee.

Customers are located through their zip's point, so distances are computed
once per zip (at most one row per postal prefix) rather than once per customer,
and the per-zip result is joined back to the customers.

Zips and warehouses meet in the cells of a map grid, so the work grows with the
pairs that lie close together and not with the product of the two tables.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions.geo import (MEAN_EARTH_RADIUS_M, degree_box, ellipsoid_distance_m, plain_decimal_text,
                                   point_in_polygon, sphere_distance_m)
from vitrine.functions.ranking import grouped_stats
from vitrine.session import materialize

# Inclusive lat/lng boxes (lat_lo, lat_hi, lng_lo, lng_hi): the loaders' box and
# the tighter one of the table constraint and the exploration maps.
LOADER_BOX = (-34.0, 5.3, -74.0, -34.0)
TABLE_BOX = (-33.75, 5.27, -73.99, -34.73)


def in_box(lat: Column, lng: Column, box=LOADER_BOX) -> Column:
    lat_lo, lat_hi, lng_lo, lng_hi = box
    return lat.between(lat_lo, lat_hi) & lng.between(lng_lo, lng_hi)


def filter_bounding_box(points: DataFrame, box=TABLE_BOX) -> DataFrame:
    """Raw survey points inside an inclusive box (repeats kept)."""
    return points.where(in_box(F.col("geolocation_lat"), F.col("geolocation_lng"), box))


def zip_points(geo: DataFrame, box=LOADER_BOX) -> DataFrame:
    """One located row per zip: median latitude and median longitude of all its
    points (repeats included), then kept only when the median lies in ``box``.
    City and state are one of the zip's non-null values.

    The medians are exact and computed with range partitioning, so a zip that
    holds a large share of all points is spread over many tasks.
    """
    pts = grouped_stats(
        geo.withColumnRenamed("geolocation_zip_code_prefix", "zip_code_prefix"), ["zip_code_prefix"],
        {"lat": ("geolocation_lat", 0.5), "lng": ("geolocation_lng", 0.5)},
        {"city": F.min("geolocation_city"), "state": F.min("geolocation_state")})
    return (pts.where(in_box(F.col("lat"), F.col("lng"), box))
            .select("zip_code_prefix", "lat", "lng", "city", "state"))


def build_geo_documents(geo: DataFrame, box=LOADER_BOX) -> DataFrame:
    """One point document per zip from a raw in-box point (not the median);
    city, state and location come from the same row."""
    inside = geo.where(in_box(F.col("geolocation_lat"), F.col("geolocation_lng"), box))
    pick = inside.groupBy(F.col("geolocation_zip_code_prefix").alias("zip_code_prefix")).agg(
        F.min(F.struct("geolocation_lat", "geolocation_lng", "geolocation_city", "geolocation_state")).alias("_r"))
    return pick.select(
        "zip_code_prefix", F.col("_r.geolocation_city").alias("city"), F.col("_r.geolocation_state").alias("state"),
        F.struct(F.lit("Point").alias("type"),
                 F.array(F.col("_r.geolocation_lng"), F.col("_r.geolocation_lat")).alias("coordinates"))
        .alias("location"))


def nearest_site_grid(points: DataFrame, key: str, sites: DataFrame, square_rounds: int = 3) -> DataFrame:
    """Exact nearest site (mean-radius sphere, ties to the smaller id) for every point: a ring search over lat/lng cells.

    Cells are so wide that they would hold one site each if these were spread evenly. In the first rounds each
    unresolved point looks at the (2k+1)^2 cells around its own (k = 1, 2, 4);
    later rounds look at whole latitude bands of 2k+1 rows, which every
    longitude and both poles fall into. A point's best candidate is final once
    it is no farther than a proven lower bound on the distance to anything
    outside the searched cells; the rest retry with k doubled, and a band of
    180 degrees covers every site. Joins are equi-joins on cells (shuffled,
    with adaptive skew splitting); each round's leftovers are written out to
    keep the lineage short.
    """
    spread = sites.agg(F.count("location"), *[F.max(f"location.{x}") - F.min(f"location.{x}") for x in ("lat", "lng")]).first()
    width = max(spread[1] or 0, spread[2] or 0) / math.sqrt(spread[0] or 1)
    # An even number of cells around the globe, so that they meet at the antimeridian.
    c = 180.0 / math.ceil(180.0 / min(max(width, 0.05), 45.0))
    lng_cells = int(math.ceil(360.0 / c))
    s = sites.select(F.col("warehouse_id"), F.col("name"), F.col("location.lat").alias("s_lat"),
                     F.col("location.lng").alias("s_lng"),
                     F.floor(F.col("location.lat") / c).cast("long").alias("ci"),
                     F.pmod(F.floor(F.col("location.lng") / c).cast("long"), F.lit(lng_cells)).alias("cj"))
    remaining = materialize(points.select(key, "lat", "lng"), "nearest_site")
    found = []
    k, rnd = 1, 0
    while True:
        square = rnd < square_rounds
        if square:
            offsets = F.array(*[F.struct(F.lit(di).alias("di"), F.lit(dj).alias("dj"))
                                for di in range(-k, k + 1) for dj in range(-k, k + 1)])
            cells = remaining.select(key, "lat", "lng", F.explode(offsets).alias("_o")).select(
                key, "lat", "lng", (F.floor(F.col("lat") / c).cast("long") + F.col("_o.di")).alias("ci"),
                F.pmod(F.floor(F.col("lng") / c).cast("long") + F.col("_o.dj"), F.lit(lng_cells)).alias("cj"))
            cand = cells.join(s, ["ci", "cj"])
        else:
            rows = F.sequence(F.lit(-k), F.lit(k))
            cells = remaining.select(key, "lat", "lng", F.explode(rows).alias("_di")).select(
                key, "lat", "lng", (F.floor(F.col("lat") / c).cast("long") + F.col("_di")).alias("ci"))
            cand = cells.join(s.drop("cj"), ["ci"])
        best = cand.groupBy(key).agg(F.min(F.struct(
            sphere_distance_m(F.col("lat"), F.col("lng"), F.col("s_lat"), F.col("s_lng")).alias("d"),
            F.col("warehouse_id"), F.col("name"), F.col("s_lat").alias("lat"), F.col("s_lng").alias("lng"))).alias("_n"))
        span = math.radians(k * c)
        everything = (not square) and k * c >= 180.0
        bound = F.lit(MEAN_EARTH_RADIUS_M * span)
        if square and (2 * k + 1) < lng_cells:
            far = F.cos(F.radians(F.least(F.lit(90.0), F.abs(F.col("lat")) + k * c)))
            lng_bound = 2 * MEAN_EARTH_RADIUS_M * F.asin(F.least(F.lit(1.0), F.sqrt(
                F.greatest(F.lit(0.0), F.cos(F.radians("lat")) * far)) * math.sin(span / 2)))
            bound = F.least(bound, lng_bound)
        final = F.col("_n").isNotNull() if everything else F.coalesce(F.col("_n.d") <= bound, F.lit(False))
        searched = materialize(remaining.join(best, key, "left").withColumn("_final", final), "nearest_site")
        found.append(searched.where("_final").drop("_final"))
        remaining = searched.where("not _final").select(key, "lat", "lng")
        if everything or remaining.isEmpty():
            break
        k, rnd = k * 2, rnd + 1
    out = found[0]
    for f in found[1:]:
        out = out.unionByName(f)
    return out


def located_customers(customers: DataFrame, zips: DataFrame) -> DataFrame:
    """Customers whose zip has a point, with that point's lat/lng."""
    z = zips.select(F.col("zip_code_prefix").alias("customer_zip_code_prefix"), "lat", "lng")
    return customers.join(z, "customer_zip_code_prefix")


def warehouse_distances(customers: DataFrame, zips: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Kilometres (2 decimals, WGS84 geodesic) from every located customer to every active warehouse."""
    sites = warehouses.where(F.col("active")).select(
        "warehouse_id", F.col("name").alias("warehouse_name"), F.col("location.lat").alias("_lat"), F.col("location.lng").alias("_lng"))
    per_zip = zips.crossJoin(sites).select(
        F.col("zip_code_prefix").alias("customer_zip_code_prefix"), "warehouse_id", "warehouse_name",
        F.round(ellipsoid_distance_m(F.col("lat"), F.col("lng"), F.col("_lat"), F.col("_lng")) / 1000, 2).alias("distance_km"))
    return (customers.select("customer_id", "customer_zip_code_prefix")
            .join(per_zip, "customer_zip_code_prefix")
            .select("customer_id", "warehouse_id", "warehouse_name", "distance_km"))


def _nearest_by_zip_raw(zips: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Per zip: nearest active site (id, name) and the unrounded WGS84 geodesic kilometres to it."""
    z = nearest_site_grid(zips, "zip_code_prefix", warehouses.where("active"))
    return z.select(
        "zip_code_prefix", F.col("_n.warehouse_id").alias("warehouse_id"), F.col("_n.name").alias("warehouse_name"),
        (ellipsoid_distance_m(F.col("lat"), F.col("lng"), F.col("_n.lat"), F.col("_n.lng")) / 1000).alias("km"))


def nearest_by_zip(zips: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Per zip: nearest active warehouse and its WGS84 geodesic kilometres (2 decimals)."""
    raw = _nearest_by_zip_raw(zips, warehouses)
    return raw.select("zip_code_prefix", "warehouse_id", "warehouse_name", F.round("km", 2).alias("distance_km"))


def nearest_warehouse(customers: DataFrame, zips: DataFrame, warehouses: DataFrame) -> DataFrame:
    per_zip = nearest_by_zip(zips, warehouses).withColumnRenamed("zip_code_prefix", "customer_zip_code_prefix")
    return (customers.select("customer_id", "customer_zip_code_prefix")
            .join(per_zip, "customer_zip_code_prefix")
            .select("customer_id", "warehouse_id", "warehouse_name", "distance_km"))


def sites_within(points: DataFrame, sites: DataFrame, radius_m: float) -> DataFrame:
    """Every pair of a point (``lat``, ``lng``) and a site at most ``radius_m`` apart on the WGS84 geodesic.

    Returns the point's columns, ``warehouse_id`` and ``distance_m``. The map is cut into bands one radius high, and each band
    into cells at least one radius wide, so a site meets only the points of the few cells around it.
    """
    # No degree of latitude is shorter than on a sphere of this radius.
    reach = min(math.degrees(radius_m / 6_335_000.0) * 1.01, 180.0)

    def cells(band: Column) -> Column:
        farthest = F.least(F.greatest(F.abs(band), F.abs(band + 1)) * reach, F.lit(90.0))
        return F.greatest(F.floor(F.cos(F.radians(farthest)) * 360 / reach), F.lit(1).cast("long"))

    def cell(lng: Column, n: Column) -> Column:
        return F.floor((lng + 180) / 360 * n)
    band = F.floor(F.col("lat") / reach)
    placed = points.withColumn("_band", band).withColumn("_cell", F.pmod(cell(F.col("lng"), cells(F.col("_band"))), cells(F.col("_band"))))
    lat, lng = F.col("location.lat"), F.col("location.lng")
    sides = F.when(F.abs(lat) + reach < 90, F.degrees(F.asin(F.least(
        F.lit(math.sin(math.radians(min(reach, 90.0)))) / F.cos(F.radians(lat)), F.lit(1.0))))).otherwise(180.0)
    near = (sites.select("warehouse_id", lat.alias("_lat"), lng.alias("_lng"), sides.alias("_sides"),
                         F.explode(F.sequence(F.floor(lat / reach) - 1, F.floor(lat / reach) + 1)).alias("_band"))
            .withColumn("_n", cells(F.col("_band"))).withColumn("_first", cell(F.col("_lng") - F.col("_sides"), F.col("_n"))))
    last = F.least(cell(F.col("_lng") + F.col("_sides"), F.col("_n")), F.col("_first") + F.col("_n") - 1)
    near = near.withColumn("_cell", F.explode(F.sequence("_first", last))).withColumn("_cell", F.pmod("_cell", "_n"))
    return (placed.join(near, ["_band", "_cell"])
            .select(*points.columns, "warehouse_id", ellipsoid_distance_m(F.col("lat"), F.col("lng"), F.col("_lat"), F.col("_lng")).alias("distance_m"))
            .where(F.col("distance_m") <= radius_m))


def _zips_near(zips: DataFrame, warehouses: DataFrame, name: str, radius_m: float) -> DataFrame:
    return sites_within(zips.select(F.col("zip_code_prefix").alias("customer_zip_code_prefix"), "lat", "lng"),
                        warehouses.where(F.col("name") == name), radius_m)


def coverage_count(customers: DataFrame, zips: DataFrame, warehouses: DataFrame, name: str,
                   radius_m: float = 50_000) -> DataFrame:
    """Located customers within the radius of each warehouse with that exact name (active or not)."""
    counts = (customers.select("customer_zip_code_prefix")
              .join(_zips_near(zips, warehouses, name, radius_m), "customer_zip_code_prefix")
              .groupBy("warehouse_id").agg(F.count(F.lit(1)).alias("customers")))
    ids = warehouses.where(F.col("name") == name).select("warehouse_id")
    return ids.join(counts, "warehouse_id", "left").select(
        "warehouse_id", F.coalesce("customers", F.lit(0)).cast("bigint").alias("customers"))


def customers_within_radius(customers: DataFrame, zips: DataFrame, warehouses: DataFrame, name: str,
                            radius_m: float = 50_000, limit: int = 100) -> DataFrame:
    """The nearest located customers within the radius of the named warehouse."""
    near = _zips_near(zips, warehouses, name, radius_m).groupBy("customer_zip_code_prefix").agg(
        F.min("distance_m").alias("distance_m"))
    return (customers.join(near, "customer_zip_code_prefix")
            .select("customer_id", "customer_state", F.round(F.col("distance_m") / 1000, 2).alias("distance_km"),
                    "distance_m")
            .orderBy("distance_m", "customer_id").limit(limit).drop("distance_m"))


def shipping_cost(requests: DataFrame, customers: DataFrame, zips: DataFrame, warehouses: DataFrame,
                  base: float = 5.00, per_km: float = 0.50) -> DataFrame:
    """Fee ``round(base + per_km * km, 2)`` per request (order_id, customer_id, requested warehouse name or null).

    The requested warehouse must be active; with no request the nearest active
    one is used. An unknown or unlocated customer, or an unusable warehouse,
    costs exactly ``base`` with a null warehouse.
    """
    z = zips.select(F.col("zip_code_prefix").alias("customer_zip_code_prefix"), "lat", "lng")
    located = customers.select("customer_id", "customer_zip_code_prefix").join(
        z, "customer_zip_code_prefix")
    nearest = _nearest_by_zip_raw(zips, warehouses).select(
        F.col("zip_code_prefix").alias("customer_zip_code_prefix"), F.col("warehouse_id").alias("_near_id"),
        F.col("km").alias("_near_km"))
    # A requested name resolves to its active site (smallest id), or to nothing usable.
    named = (warehouses.groupBy(F.col("name").alias("requested_warehouse"))
             .agg(F.min(F.struct((~F.col("active")).alias("inactive"), F.col("warehouse_id"),
                                 F.col("location.lat").alias("lat"), F.col("location.lng").alias("lng"))).alias("_r")))
    r = (requests.join(located, "customer_id", "left")
         .join(nearest, "customer_zip_code_prefix", "left")
         .join(named, "requested_warehouse", "left"))
    requested_ok = F.col("_r").isNotNull() & ~F.col("_r.inactive")
    km_requested = ellipsoid_distance_m(F.col("lat"), F.col("lng"), F.col("_r.lat"), F.col("_r.lng")) / 1000
    wid = (F.when(F.col("lat").isNull(), F.lit(None))
           .when(F.col("requested_warehouse").isNull(), F.col("_near_id"))
           .when(requested_ok, F.col("_r.warehouse_id")))
    km = (F.when(F.col("lat").isNull(), F.lit(None))
          .when(F.col("requested_warehouse").isNull(), F.col("_near_km"))
          .when(requested_ok, km_requested))
    return r.select("order_id", "customer_id", wid.alias("warehouse_id"), km.alias("_km")) \
            .select("order_id", "customer_id", "warehouse_id",
                    F.coalesce(F.round(F.lit(base) + F.lit(per_km) * F.col("_km"), 2), F.lit(base)).alias("shipping_cost"))


def points_near(zips: DataFrame, lng: float, lat: float, max_m: float = 50_000,
                radius_m: float = 6_378_100.0) -> DataFrame:
    """Zip points within ``max_m`` (inclusive) of a centre on a sphere of ``radius_m``, nearest first."""
    lat_lo, lat_hi, lng_lo, lng_hi = degree_box(lat, lng, max_m)
    d = sphere_distance_m(F.col("lat"), F.col("lng"), lat, lng, radius_m)
    return (zips.where(F.col("lat").between(lat_lo, lat_hi) & F.col("lng").between(lng_lo, lng_hi))
            .select("zip_code_prefix", d.alias("_d")).where(F.col("_d") <= max_m)
            .select("zip_code_prefix", (F.col("_d") / 1000).alias("distance_km"))
            .orderBy("distance_km", "zip_code_prefix"))


def site_distance_report(warehouses: DataFrame, origin: str) -> DataFrame:
    """Every warehouse as a WKT point with its geodesic kilometres from the named origin."""
    o = warehouses.where(F.col("name") == origin).agg(F.min(F.struct("warehouse_id", "location.lat", "location.lng"))).first()[0]
    lng, lat = F.col("location.lng"), F.col("location.lat")
    dist = (F.round(ellipsoid_distance_m(lat, lng, F.lit(o["lat"]), F.lit(o["lng"])) / 1000, 2)
            if o is not None else F.lit(None).cast("double"))
    return warehouses.select(
        "warehouse_id", "name",
        F.concat(F.lit("POINT("), plain_decimal_text(lng), F.lit(" "), plain_decimal_text(lat), F.lit(")")).alias("wkt"),
        F.col("address.city").alias("address_city"), dist.alias("distance_km"))


def points_within(zips: DataFrame, polygon: Sequence[tuple[float, float]]) -> DataFrame:
    """Zip points strictly inside a planar polygon of (lng, lat) vertices."""
    return zips.where(point_in_polygon(F.col("lng"), F.col("lat"), polygon)).select("zip_code_prefix", "lat", "lng")
